"""File-level checks: completeness, header drift, arrival lag and duplicate deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.overlap import find_overlapping_sets
from tallyhouse.plans.sales import ROW_ERRORS, first_row_error, with_date_and_price
from tallyhouse.schemas import TRANSACTION_COLUMNS, TRANSACTION_VALUES
from tallyhouse.sources.csv_files import describe_headers


def get_file_receipts(register: DataFrame) -> DataFrame:
    """Return the `sender` and `received_on` date of each registered file."""
    received_on = F.col("received_at").cast("date").alias("received_on")
    return register.select("file_name", "sender", received_on)


def _sender_and_month() -> list[Column]:
    received_on = F.col("received_on")
    return [
        F.col("sender"),
        F.year(received_on).alias("year"),
        F.month(received_on).alias("month"),
    ]


def reconcile_register(register: DataFrame, feed: DataFrame) -> DataFrame:
    """Mark each expected or delivered file as ok, unlisted, empty or never_arrived."""
    delivered = feed.groupBy("file_name").agg(F.count("*").alias("n_rows"))
    status = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("n_rows").isNotNull(), "ok")
        .when(F.col("received_at").isNotNull(), "empty")
        .otherwise("never_arrived")
    )
    return (
        register.withColumn("is_listed", F.lit(True))
        .join(delivered, "file_name", "full")
        .select("file_name", "sender", status.alias("status"), "n_rows")
        .fillna({"n_rows": 0})
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the expected columns, and count its data lines."""
    files = lines.groupBy("file_name").agg(
        F.min_by("raw_line", "line_no").alias("raw_line"),
        F.count_if(F.col("raw_line") != "").alias("n_lines"),
    )
    expected = F.lit([column.header for column in TRANSACTION_COLUMNS])
    extra = F.filter("names", lambda name: ~F.array_contains(expected, name))
    return describe_headers(files).select(
        "file_name",
        F.size("names").alias("n_columns"),
        F.array_join(F.array_except(expected, "names"), ",").alias("missing_columns"),
        F.size(extra).alias("n_extra"),
        "readable",
        (F.col("readable") & (F.col("places") != F.sort_array("places"))).alias(
            "reordered"
        ),
        (F.col("n_lines") - (F.col("raw_line") != "").cast("int")).alias("data_lines"),
    )


def find_resent_files(feed: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Find file pairs sharing at least `min_overlap` of the smaller file's distinct complete rows.

    The file name is part of a sale's key, so the warehouse double-counts these rows.
    """
    complete_rows = feed.dropna(subset=list(TRANSACTION_VALUES))
    pairs = find_overlapping_sets(
        complete_rows, "file_name", TRANSACTION_VALUES, min_overlap
    )
    file_structs = [
        F.struct(f"{side}.name", f"{side}.size") for side in ("smaller", "larger")
    ]
    first = F.least(*file_structs)
    later = F.greatest(*file_structs)
    return pairs.select(
        first["name"].alias("first_file"),
        later["name"].alias("later_file"),
        first["size"].alias("first_rows"),
        later["size"].alias("later_rows"),
        F.col("shared").alias("shared_rows"),
        (F.col("shared") == F.col("larger.size")).alias("identical"),
    )


def measure_arrival_lag(
    sales: DataFrame, register: DataFrame, grace_days: int = 30
) -> DataFrame:
    """Measure the lag in days from sale to file receipt, per sender and month of receipt.

    Sales from files with no recorded receipt date are excluded.
    """
    daily_totals = sales.groupBy("file_name", "txn_date").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount")
    )
    delay = F.datediff("received_on", "txn_date")
    return (
        daily_totals.join(
            get_file_receipts(register).dropna(subset=["received_on"]), "file_name"
        )
        .groupBy(*_sender_and_month())
        .agg(
            F.sum("n").alias("n_sales"),
            F.sum(F.when(delay > grace_days, F.col("n")).otherwise(0)).alias("n_late"),
            exact_sum(F.when(delay > grace_days, F.col("amount"))).alias(
                "late_revenue"
            ),
            F.sum(F.when(delay < 0, F.col("n")).otherwise(0)).alias("n_future"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def build_sender_scorecard(feed: DataFrame, register: DataFrame) -> DataFrame:
    """Count the rows that a load would reject, by reason, per sender and month of receipt.

    Duplicates are counted rather than identified, so only keys are shuffled. Files missing from
    the register have a null sender.
    """
    error = F.col("fault")
    valid_txn_id = F.when(error.isNull(), F.col("txn_id"))
    rejects = {f"n_{name}": F.count_if(error == name) for name in ROW_ERRORS}
    rejects["n_duplicate_key"] = F.count(valid_txn_id) - F.count_distinct(valid_txn_id)
    file_counts = (
        with_date_and_price(feed)
        .withColumn("fault", first_row_error())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_rows"),
            *(n.alias(name) for name, n in rejects.items()),
        )
    )
    return (
        file_counts.join(get_file_receipts(register), "file_name", "left")
        .groupBy(*_sender_and_month())
        .agg(
            F.count("*").alias("n_files"),
            *(F.sum(n).alias(n) for n in ("n_rows", *rejects)),
        )
        .withColumn("rejected_share", sum(map(F.col, rejects)) / F.col("n_rows"))
    )
