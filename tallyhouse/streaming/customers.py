"""Maintain customer tables from a stream of feed rows that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import number_rows
from tallyhouse.plans.merging import BucketedTable
from tallyhouse.plans.sales import clean_sales, filter_purchases
from tallyhouse.schemas import FEED_ORDER
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming.sink import write_files_to_store, write_to_store

CUSTOMER_REGISTER = BucketedTable("customer_register", ("customer_name",))
BUYING_SPELLS = BucketedTable("buying_spells", ("cust",))

_SEEN_LINES = BucketedTable("customer_register_lines", ("file_name", "word_no"))
_HIGHEST_ID = "highest id of customer_register"


def register_customers(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `CUSTOMER_REGISTER`, assigning each new customer a stable, sequential ID.

    The country comes from the customer's first row in feed order, even if that row arrives last.
    Files may arrive in parts, so redelivered data is deduplicated by line rather than by file.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        updates = _deduplicate_lines(draft, batch).select(
            F.col("cust").alias("customer_name"),
            F.lit(None).cast("bigint").alias("customer_id"),
            F.col("country").alias("country_name"),
            F.col("file_name").alias("first_file"),
            F.col("line_no").alias("first_line"),
            F.lit(1).alias("n_rows"),
        )
        CUSTOMER_REGISTER.merge(
            draft, _aggregate_by_customer(updates), partial(_with_ids, draft)
        )

    valid_df = feed.select(*FEED_ORDER, "cust", "country").dropna(
        subset=["cust", "country"]
    )
    return write_to_store(valid_df, store, CUSTOMER_REGISTER.name, process_batch, every)


def _deduplicate_lines(draft: Draft, batch: DataFrame) -> DataFrame:
    """Deduplicate lines within and across batches, tracking seen lines in a bitmap."""
    lines = checkpoint(
        batch.distinct().withColumn("word_no", F.shiftright("line_no", 6))
    )
    bitmask = F.expr("shiftleft(1L, int(line_no & 63))")
    key = _SEEN_LINES.key
    bitmaps = lines.select(*key, bitmask.alias("seen"))
    if _SEEN_LINES.name in draft.tables:
        existing = checkpoint(_SEEN_LINES.rows_for(draft, lines))
        is_new = F.coalesce(F.col("seen").bitwiseAND(bitmask) == 0, F.lit(True))
        lines = lookup(lines, existing, key).filter(is_new)
        bitmaps = bitmaps.unionByName(existing)
    _SEEN_LINES.put(draft, bitmaps.groupBy(*key).agg(F.bit_or("seen").alias("seen")))
    return lines


def _aggregate_by_customer(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("customer_name")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.min(F.struct("first_file", "first_line", "country_name")).alias("first"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select("customer_name", "customer_id", "first.*", "n_rows")
    )


def _with_ids(draft: Draft, rows: DataFrame) -> DataFrame:
    customers = checkpoint(_aggregate_by_customer(rows))
    new_customers = customers.filter(F.col("customer_id").isNull()).drop("customer_id")
    numbered = number_rows(
        new_customers, ["first_file", "first_line", "customer_name"], "customer_id"
    )
    max_id = draft.notes.get(_HIGHEST_ID, 0)
    draft.notes[_HIGHEST_ID] = max_id + new_customers.count()
    return customers.filter(F.col("customer_id").isNotNull()).unionByName(
        numbered.withColumn("customer_id", F.col("customer_id") + max_id)
    )


def track_buying_spells(
    feed: DataFrame, store: Store, max_gap_days: int = 30, every: str | None = None
) -> StreamingQuery:
    """Sessionize each customer's purchases into `BUYING_SPELLS`, split at gaps over `max_gap_days`.

    Files must arrive complete, and each is processed once. An arbitrarily late sale can merge two
    existing spells, which Spark's session windows don't allow once the watermark closes them.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        daily_totals = (
            filter_purchases(clean_sales(batch))
            .groupBy("cust", F.col("txn_date").alias("first_date"))
            .agg(F.count("*").alias("n_sales"), exact_sum("amount").alias("revenue"))
            .withColumn("last_date", F.col("first_date"))
        )
        BUYING_SPELLS.merge(
            draft, daily_totals, partial(_merge_spells, gap=max_gap_days)
        )

    return write_files_to_store(feed, store, BUYING_SPELLS.name, process_batch, every)


def _merge_spells(spells: DataFrame, gap: int) -> DataFrame:
    window = Window.partitionBy("cust").orderBy("first_date", "last_date")
    prev_max_date = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "follows_lapse", F.datediff("first_date", prev_max_date) > gap
        )
        .withColumn("spell_no", F.count_if("follows_lapse").over(window))
        .groupBy("cust", "spell_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_sales").alias("n_sales"),
            exact_sum("revenue").alias("revenue"),
        )
        .drop("spell_no")
    )
