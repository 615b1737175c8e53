"""Fact tables and running totals over a stream of feed rows.

Each transaction file must arrive in a single micro-batch, because lines are deduplicated within
their file. A redelivered file is counted only once.

No watermark is used: sales arrive months late, and a mistyped year would advance it past all valid
data. Instead, the stored table holds the state, and a sale updates its period however late it is.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import exact_sum
from tallyhouse.plans.incremental import take_with_product_facts, take_with_rep_facts
from tallyhouse.plans.merging import merge_by_year
from tallyhouse.plans.sales import clean_sales
from tallyhouse.schemas import REPORTING_YEARS, Years
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming.sink import write_files_to_store, write_to_store

SLIDING_REVENUE = "sliding_revenue"


def track_product_facts(
    feed: DataFrame,
    store: Store,
    years: Years = REPORTING_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest new files into the store and incrementally update `product_facts`."""
    apply_batch = partial(take_with_product_facts, years=years)
    return write_to_store(feed, store, "product_facts", apply_batch, every)


def track_rep_facts(
    feed: DataFrame,
    reps: DataFrame,
    store: Store,
    years: Years = REPORTING_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest new files into the store and incrementally update `rep_facts`."""
    apply_batch = partial(take_with_rep_facts, reps=reps, years=years)
    return write_to_store(feed, store, "rep_facts", apply_batch, every)


def track_sliding_revenue(
    feed: DataFrame, store: Store, window_weeks: int = 4, every: str | None = None
) -> StreamingQuery:
    """Maintain `sliding_revenue`: totals per country over `window_weeks` weeks from each Monday."""

    def sum_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("country", "period_start", "year").agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("units").alias("units"),
            exact_sum("revenue").alias("revenue"),
        )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        merge_by_year(
            draft,
            SLIDING_REVENUE,
            _aggregate_sliding_windows(clean_sales(batch_df), window_weeks),
            sum_totals,
        )

    return write_files_to_store(feed, store, SLIDING_REVENUE, merge_batch, every)


def _aggregate_sliding_windows(sales_df: DataFrame, window_weeks: int) -> DataFrame:
    """Pre-aggregate sales by country and week, then explode to one row per overlapping window."""
    window_starts = F.array(
        *(F.date_sub("monday", 7 * week_offset) for week_offset in range(window_weeks))
    )
    return (
        sales_df.groupBy(
            "country", F.date_sub("txn_date", F.weekday("txn_date")).alias("monday")
        )
        .agg(
            F.count("*").alias("n_sales"),
            F.sum("qty").alias("units"),
            exact_sum("amount").alias("revenue"),
        )
        .withColumn("period_start", F.explode(window_starts))
        .withColumn("year", F.year("period_start"))
        .drop("monday")
    )
