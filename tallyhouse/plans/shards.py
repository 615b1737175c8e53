"""Summary statistics and compaction for the year partitions of the sales table."""

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError, MissingTableError
from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.ranking import top_k_per_key
from tallyhouse.quality.constraints import checksum
from tallyhouse.schemas import FEED_ORDER, SALES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.sources.store import Snapshot, Store

TARGET_FILE_BYTES = 256 * 1024 * 1024

_MONEY_COLUMNS = ("amount", "exact_revenue")
_FILE_METADATA = "struct<file_path: string, file_size: bigint>"


def shard_totals(sales: DataFrame) -> DataFrame:
    """Return the row count, units, revenue and date range for each year of clean sales."""
    return sales.groupBy("year").agg(
        F.count("*").alias("n_sales"),
        F.sum("qty").alias("units"),
        exact_sum("amount").alias("revenue"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def source_totals(sales: DataFrame) -> DataFrame:
    """Return the row count, source file count and revenue for each year of clean sales."""
    return sales.groupBy("year").agg(
        F.count("*").alias("n_sales"),
        F.count_distinct("file_name").alias("n_source_files"),
        exact_sum("amount").alias("revenue"),
    )


def preview(sales: DataFrame, rows: int = 10) -> DataFrame:
    """Return the first `rows` clean sales of each year, in feed order."""
    return top_k_per_key(sales, ["year"], FEED_ORDER, rows, "row_no").select(
        "year",
        "row_no",
        "file_name",
        "txn_id",
        "txn_date",
        "cust",
        "prod",
        "qty",
        "amount",
    )


def compact(
    store: Store, table: str = SALES, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact only the year partitions that have more files than their size requires.

    The new files are committed only after their row counts, revenue and checksums are verified
    against the originals. Returns each year's `files_before` and `files_after`.
    """
    with store.draft() as draft:
        if draft.partition_column(table) != "year":
            raise MissingTableError(f"{table} is not stored as yearly shards")
        stats_before = checkpoint(_files_per_year(draft, table, "files_before"))
        target_file_counts = {
            stats.year: n_files
            for stats in stats_before.collect()
            if (n_files := ceil(stats.n_bytes / target_file_bytes)) < stats.files_before
        }
        if target_file_counts:
            old_df = draft.read_partitions(table, target_file_counts)
            repartitioned = {
                year: _into_files(draft.read_partitions(table, [year]), {year: n_files})
                for year, n_files in target_file_counts.items()
            }
            draft.replace_shards(table, repartitioned)
            new_df = draft.read_partitions(table, target_file_counts)
            expected, actual = run_concurrently(
                store.spark,
                lambda: _collect_year_fingerprints(old_df),
                lambda: _collect_year_fingerprints(new_df),
            )
            if actual != expected:
                raise DataQualityError(
                    f"Compaction would turn {expected} into {actual}"
                )
    return stats_before.join(_files_per_year(draft, table, "files_after"), "year").drop(
        "n_bytes"
    )


def _files_per_year(tables: Snapshot, table: str, count_column: str) -> DataFrame:
    """Return each year's file count and total size, without reading any data columns."""
    metadata = (
        F.col("_metadata")
        if tables.folders(table)
        else F.lit(None).cast(_FILE_METADATA)
    )
    files = tables.read(table).select(
        "year", metadata["file_path"], metadata["file_size"].alias("size")
    )
    aggregates = [F.count("*").alias(count_column), F.sum("size").alias("n_bytes")]
    return files.distinct().groupBy("year").agg(*aggregates)


def _collect_year_fingerprints(sales: DataFrame) -> list[Row]:
    revenue_sums = [F.sum(name) for name in _MONEY_COLUMNS if name in sales.columns]
    fingerprints = sales.groupBy("year").agg(
        F.count("*"), *revenue_sums, checksum(sales.columns)
    )
    return sorted(fingerprints.collect())


def _into_files(sales: DataFrame, files_per_year: dict[int, int]) -> DataFrame:
    """Hash-partition each year's rows evenly into dedicated partitions, one per output file."""
    years = list(files_per_year)
    file_counts = list(files_per_year.values())
    year_index = F.array_position(F.lit(years), F.col("year")).cast("int")
    first_partition = F.element_at(F.lit([0, *accumulate(file_counts)]), year_index)
    offset = F.pmod(
        F.hash(*sales.columns), F.element_at(F.lit(file_counts), year_index)
    )
    return sales.repartitionById(sum(file_counts), first_partition + offset)
