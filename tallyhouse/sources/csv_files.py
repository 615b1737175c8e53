"""Readers for the CSV files delivered by depots, agencies and HR.

Transaction files come from many senders, who may reorder, add or omit columns. Spark's CSV reader
maps columns by position and would silently swap values, so each file's columns are matched to
the declared schema by the names in its own header.

A file is *readable* if its header contains every declared column exactly once. A *valid record*
is a data line of such a file that is properly quoted, has as many fields as the header, and has a
number or a missing value in every numeric column. Valid records are the rows of the feed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.csv_fields import field_text, split_fields, parse_value
from tallyhouse.functions.money import MISSING_VALUE_MARKERS
from tallyhouse.operators.lookup import lookup
from tallyhouse.schemas import (
    FEED_ORDER,
    REGION_COLUMNS,
    ROSTER_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_VALUES,
    CsvColumn,
)
from tallyhouse.sources.csv_lines import (
    number_lines,
    require_readable,
    scan_files,
    measure_blocks,
)
from tallyhouse.sources.filesystem import to_glob_patterns

# Quotes are escaped by doubling, whitespace is preserved, and a quoted field may span lines.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def describe_headers(headers: DataFrame) -> DataFrame:
    """Validate the header lines in `raw_line` against the declared transaction columns.

    Adds `names` (empty if the line is empty or badly quoted), `places` (the 1-based position of
    each declared column's first occurrence, or 0 if missing) and `readable`.
    """
    fields = F.when(F.col("raw_line") != "", split_fields(F.col("raw_line")))
    declared = F.lit([column.header for column in TRANSACTION_COLUMNS])
    n_declared = F.size(
        F.filter("names", lambda name: F.array_contains(declared, name))
    )
    return (
        headers.withColumn("names", F.coalesce(fields, F.array()))
        .withColumn(
            "places",
            F.transform(declared, lambda name: F.array_position("names", name)),
        )
        .withColumn(
            "readable",
            ~F.array_contains("places", 0) & (n_declared == F.size(declared)),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line. The header must have `line_no` 1.

    Valid records get the feed's columns and a null `defect`. Malformed lines keep their
    `raw_line` and get the first defect that applies: bad_header, bad_shape or bad_number.
    """
    layouts = _with_layout(
        lines.filter(F.col("line_no") == 1).select("file_name", "raw_line")
    )
    return _parse(lookup(lines, layouts, ["file_name"], "inner", spread=["line_no"]))


def parse_scan(scan_df: DataFrame) -> DataFrame:
    """Parse a file scan like `parse_lines`, without materializing its lines.

    The first pass counts lines per block and finds the headers; the second numbers and parses.
    """
    blocks = _with_layout(
        measure_blocks(scan_df).withColumnRenamed("header", "raw_line")
    )
    return _parse(number_lines(scan_df, blocks))


def _with_layout(headers: DataFrame) -> DataFrame:
    return (
        describe_headers(headers)
        .withColumn("width", F.size("names"))
        .drop("raw_line", "names")
    )


def _parse(lines_with_layout: DataFrame) -> DataFrame:
    data_lines = lines_with_layout.filter(
        (F.col("line_no") > 1) & (F.col("raw_line") != "")
    )
    fields = split_fields(F.col("raw_line"))
    texts = F.transform(
        "places", lambda pos: field_text(F.get("fields", pos.cast("int") - 1))
    )
    has_valid_shape = F.array_size("fields").eqNullSafe(F.col("width"))
    # The generator blocks predicate pushdown, so downstream filters don't split the line again.
    split_df = data_lines.withColumn("fields", fields).select(
        "*",
        F.inline(
            F.array(F.struct(texts.alias("texts"), has_valid_shape.alias("is_whole")))
        ),
    )

    values, bad_number_checks = {}, []
    for index, column in enumerate(TRANSACTION_COLUMNS):
        text = F.get("texts", index)
        values[column.name] = parse_value(text, column.type)
        if column.type != "string":
            bad_number_checks.append(text.isNotNull() & F.col(column.name).isNull())
    defect = (
        F.when(~F.col("readable"), "bad_header")
        .when(~F.col("is_whole"), "bad_shape")
        .when(reduce(or_, bad_number_checks), "bad_number")
    )
    return (
        split_df.withColumns(values)
        .select(*FEED_ORDER, *TRANSACTION_VALUES, defect.alias("defect"), "raw_line")
        .withColumn("raw_line", F.when(F.col("defect").isNotNull(), F.col("raw_line")))
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that have no defect, in the feed schema."""
    return parsed_df.filter(F.col("defect").isNull()).select(
        *TRANSACTION_VALUES, *FEED_ORDER
    )


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text, file name, position and rejection reason of each malformed line."""
    return parsed_df.filter(F.col("defect").isNotNull()).select(
        "file_name",
        F.col("line_no").alias("line_position"),
        F.col("defect").alias("reason"),
        "raw_line",
    )


def read_transactions(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the valid records of multiple transaction files as one feed. Duplicates are kept.

    Malformed lines are skipped; to keep them, use `parse_lines` and `malformed_lines`.
    """
    require_readable(spark, paths)
    return get_valid_records(parse_scan(scan_files(spark, paths)))


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the sales rep roster."""
    return read_declared_columns(spark, path, ROSTER_COLUMNS)


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping from `country` to `region_name`."""
    return read_declared_columns(spark, path, REGION_COLUMNS)


def read_declared_columns(
    spark: SparkSession, path: str, columns: Sequence[CsvColumn]
) -> DataFrame:
    """Read the declared columns, by name, from one file or from files with the same header.

    These files hold reference data, so nothing is quarantined: any malformed line fails the job.
    """
    require_readable(spark, path)
    patterns = to_glob_patterns(spark, path)
    header = spark.read.options(**CSV_DIALECT).csv(patterns).columns
    if missing := [column.header for column in columns if column.header not in header]:
        raise DataQualityError(
            f"{path} must have each of these columns once: {missing}"
        )
    schema = StructType([StructField(name, StringType()) for name in header])
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, enforceSchema=False, mode="FAILFAST"
    )

    values = []
    for column in columns:
        text = F.when(
            ~F.col(column.header).isin(*MISSING_VALUE_MARKERS), F.col(column.header)
        )
        type_error = F.raise_error(
            F.concat(F.lit(f"{column.header} is no {column.type}: "), text)
        )
        value = F.when(
            text.isNotNull(), F.coalesce(parse_value(text, column.type), type_error)
        )
        values.append(value.alias(column.name))
    return reader.csv(patterns).select(values)
