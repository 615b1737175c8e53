"""Warehouse jobs that run on a directory of feed tables.

Jobs that persist output write to `out_dir`, by default a new directory under the session's shared
directory, and return the data read back from there. Jobs can share a store and run in any order.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import (
    closing,
    dimensions,
    facts,
    loading,
    quarantine,
    reports,
    shards,
    upkeep,
)
from tallyhouse.plans.sales import clean_sales, read_sales
from tallyhouse.schemas import SALE_KEY, SALES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import checkpoint, new_scratch_path
from tallyhouse.sources.store import Store
from tallyhouse.sources.writing import is_large_input

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def dim_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the product dimension, with one surrogate key per product name and price."""
    with Store(spark, out_dir).draft() as draft:
        upkeep.extend_products(draft, Feeds(spark, data_dir).transactions())
    return draft.read("products")


def dim_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every country in the feed, with ids assigned in order of first appearance."""
    with Store(spark, out_dir).draft() as draft:
        upkeep.extend_countries(draft, Feeds(spark, data_dir).transactions())
    return draft.read("country_lookup")


def country_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the country dimension, with a world region where one is known."""
    reader = Feeds(spark, data_dir)
    with Store(spark, out_dir).draft() as draft:
        upkeep.extend_countries(draft, reader.transactions())
        draft.replace(upkeep.COUNTRY_REGIONS, reader.regions())
        return upkeep.write_country_dimension(draft)


def _rep_facts(reader: Feeds) -> DataFrame:
    return facts.build_rep_facts(
        clean_sales(reader.transactions()), dimensions.build_reps(reader.roster())
    )


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest years covered by the product facts."""
    return reports.year_range(
        facts.years_with_facts(Feeds(spark, data_dir).transactions())
    )


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year with product facts, which the quarterly report covers."""
    return reports.latest_year(
        facts.years_with_facts(Feeds(spark, data_dir).transactions())
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five products by revenue across all reporting years."""
    return reports.top_products(
        facts.build_named_product_facts(Feeds(spark, data_dir).transactions())
    )


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by product and quarter for the latest year."""
    feed = Feeds(spark, data_dir).transactions()
    return reports.quarterly_revenue(checkpoint(facts.build_named_product_facts(feed)))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by product and country for the first and last years combined."""
    feed = Feeds(spark, data_dir).transactions()
    return reports.country_revenue(checkpoint(facts.build_named_product_facts(feed)))


def load_files_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load files in order, stopping before the first invalid one, and report each file's status."""
    store = Store(spark, out_dir)
    load_log = loading.load_until_invalid_file(
        store, Feeds(spark, data_dir).transactions()
    )
    return loading.file_totals(store.snapshot(), load_log).select(
        "file_name",
        "status",
        F.col("n_sales").alias("stored_rows"),
        F.col("revenue").alias("stored_revenue"),
        "fault_line",
    )


def partition_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales partitioned by year and return summary statistics for each partition."""
    store = Store(spark, out_dir)
    snapshot = store.snapshot()
    if SALES in snapshot.tables and not snapshot.partition_column(SALES):
        loading.split_by_year(store)
    loading.load_new_files(store, Feeds(spark, data_dir).transactions())
    return shards.shard_totals(store.read(SALES))


def preview_year_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten sales of each year."""
    return shards.preview(read_sales(spark, data_dir))


def replay_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the sales, then repair the rejected rows and load those without a key conflict."""
    store = Store(spark, out_dir)
    loading.load_new_files(store, Feeds(spark, data_dir).transactions())
    return quarantine.replay_rejects(store)


def month_end_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the changes from each monthly close, booking late sales and corrections on arrival."""
    reader = Feeds(spark, data_dir)
    inputs = reader.transactions(), reader.file_register(), reader.corrections()
    return Store(spark, out_dir).replace("closes", closing.build_close_ledger(*inputs))
