"""Read input text files as a table of lines: `file_name`, `line_no` and `raw_line`.

Line numbers determine which duplicate transaction is kept and help senders locate errors, but
Spark's readers don't provide them. They are derived here from the blocks (input splits) in which
Spark reads a file, so a large file is still read in parallel.

A file may also arrive as part files in a folder called `file_name=<its name>`. The parts are
read in name order, and only the first has a header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import number_rows
from tallyhouse.sources.filesystem import to_glob_patterns, find_hidden_files
from tallyhouse.sources.scratch import checkpoint

_PARTS_FOLDER = "file_name="


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, folders or glob patterns as numbered lines, including empty lines."""
    require_readable(spark, paths)
    scan_df = scan_files(spark, paths)
    lines = number_lines(scan_df, measure_blocks(scan_df).drop("header"))
    return lines.select("file_name", "line_no", "raw_line")


def require_readable(spark: SparkSession, paths: str | Sequence[str]) -> None:
    """Raise DataQualityError if Spark would skip any input file as hidden."""
    if hidden := find_hidden_files(spark, paths):
        raise DataQualityError(
            f"Files with hidden names can't be read, such as {hidden[:3]}"
        )


def scan_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan non-hidden files with block metadata, keeping the partitioning fixed across reads.

    Spark would otherwise recompute the splits for each job from the current number of executors.
    """
    text_df = spark.read.text(to_glob_patterns(spark, paths), recursiveFileLookup=True)
    jdf = with_block_metadata(text_df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def with_block_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and block start to each row of a batch or streaming text scan."""
    return text_df.select(
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def measure_blocks(scan_df: DataFrame) -> DataFrame:
    """Compute the `file_name`, file `header` and line number `offset` of each block in a scan."""
    blocks = (
        _with_line_counter(scan_df)
        .groupBy("path", "block")
        .agg(
            F.min("counter").alias("first"),
            F.min_by("raw_line", "counter").alias("first_line"),
            F.count("*").alias("n_lines"),
        )
        .withColumns(_parse_file_uri(F.col("path")))
    )
    window = Window.partitionBy("file_name").orderBy("path", "block")
    lines_before = F.sum("n_lines").over(window) - F.col("n_lines")
    name_conflict_error = F.raise_error(
        F.concat(F.lit("Two input files are called "), "file_name")
    )
    return blocks.select(
        "path",
        "block",
        "file_name",
        F.first("first_line").over(window).alias("header"),
        F.when(
            F.col("place") == F.first("place").over(window),
            lines_before - F.col("first") + 1,
        )
        .otherwise(name_conflict_error)
        .alias("offset"),
    )


def number_lines(scan_df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Re-read a scan and add `line_no` and the block columns from `measure_blocks` to each line."""
    joined = lookup(
        _with_line_counter(scan_df),
        blocks,
        ["path", "block"],
        "inner",
        spread=["counter"],
    )
    numbered = joined.withColumn("line_no", F.col("counter") + F.col("offset"))
    return numbered.drop("path", "block", "counter", "offset")


def _with_line_counter(scan_df: DataFrame) -> DataFrame:
    """Add a `counter` that is consecutive within each block, as tasks read blocks sequentially."""
    return scan_df.withColumn("counter", F.monotonically_increasing_id())


def _parse_file_uri(uri: Column) -> dict[str, Column]:
    """Extract the logical file name and parent folder from the URI of a file or part file."""

    def unescape(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    segments = F.split(uri, "/")
    folder = unescape(F.element_at(segments, -2))
    is_part = folder.startswith(_PARTS_FOLDER)
    # Spark escapes partition values a second time and uses a placeholder for empty values.
    value = F.regexp_replace(
        folder, rf"\A{_PARTS_FOLDER}(__HIVE_DEFAULT_PARTITION__\z)?", ""
    )
    return {
        "file_name": F.when(is_part, unescape(value)).otherwise(
            unescape(F.element_at(segments, -1))
        ),
        "place": F.regexp_replace(uri, r"/[^/]*\z", ""),
    }


def renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber `line_no` consecutively from 1 within each file, preserving order.

    Only files with gaps in their numbering are sorted; the others are shifted by an offset.
    """
    line_ranges = checkpoint(
        lines.groupBy("file_name").agg(
            F.min("line_no").alias("first"),
            F.try_subtract(F.max("line_no"), F.min("line_no"))
            .eqNullSafe(F.count("*") - 1)
            .alias("unbroken"),
        )
    )
    joined = lookup(lines, line_ranges, ["file_name"], "inner", spread=["line_no"])
    shifted = joined.filter("unbroken").select(
        "file_name",
        (F.try_subtract("line_no", "first") + 1).alias("line_no"),
        "raw_line",
    )
    if line_ranges.filter(~F.col("unbroken")).isEmpty():
        return shifted
    renumbered = number_rows(
        joined.filter(~F.col("unbroken")), ["line_no"], "place", ["file_name"]
    )
    return shifted.union(renumbered.select("file_name", "place", "raw_line"))
