"""The rules that a relational database would enforce. Parquet doesn't, so each is a job.

A check returns the offending rows; `require_none` turns it into a gate.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.dates import parse_sale_date
from tallyhouse.functions.money import price_is_missing
from tallyhouse.operators.lookup import lookup, should_prefilter
from tallyhouse.operators.repeats import split_duplicate_candidates
from tallyhouse.schemas import FEED_ORDER, SALE_KEY, TRANSACTION_VALUES
from tallyhouse.sources.scratch import materialize

_MAX_EXAMPLES = 3


def require_no_violations(violations: DataFrame, problem: str) -> None:
    """Raise DataQualityError, with a few examples, if there is any violation."""
    if examples := violations.take(_MAX_EXAMPLES):
        raise DataQualityError(
            f"{problem}, such as {[row.asDict() for row in examples]}"
        )


def require_matching_row_count(source: DataFrame, *parts: DataFrame) -> None:
    """Raise DataQualityError unless the parts together have as many rows as their source."""
    signed = [
        source.select(F.lit(-1).alias("n")),
        *(part.select(F.lit(1)) for part in parts),
    ]
    if difference := reduce(DataFrame.union, signed).agg(F.sum("n")).first()[0]:
        raise DataQualityError(
            f"The stored rows differ from those read by {difference:+}"
        )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that more than one row has, with `n_rows`."""
    return (
        rows.groupBy(*key).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)
    )


def find_orphan_keys(rows: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Return the values of `key` that no parent has, with `n_rows`. Null refers to nothing."""
    used = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"))
    )
    return used.join(parents.select(key), key, "left_anti")


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate rows into a number that depends on their values but not on their order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))


def fingerprint(rows: DataFrame) -> Row:
    """Count and checksum a table, to compare it with a copy without joining the two."""
    return rows.agg(
        F.count("*").alias("n_rows"), checksum(rows.columns).alias("checksum")
    ).first()


def validate_dates(feed: DataFrame) -> DataFrame:
    """Count each file's invalid sale dates and show the first."""
    is_bad = F.col("is_bad")
    kinds = (
        feed.withColumn("is_bad", parse_sale_date(F.col("date_text")).isNull())
        .groupBy(
            "file_name", "is_bad", F.when(is_bad, F.col("date_text")).alias("text")
        )
        .agg(
            F.count("*").alias("n"),
            F.min(F.when(is_bad, F.col("line_no"))).alias("line"),
        )
    )
    return kinds.groupBy("file_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_bad, F.col("n")).otherwise(0)).alias("bad_dates"),
        F.min("line").alias("first_bad_line"),
        F.min_by("text", "line").alias("first_bad_text"),
        F.bool_and(~is_bad).alias("passed"),
    )


def find_missing_values(feed: DataFrame) -> DataFrame:
    """List each required value that a feed row lacks. Only a price can be missing yet not null."""
    lacks = {name: F.col(name).isNull() for name in TRANSACTION_VALUES}
    lacks["unitcost"] = price_is_missing(F.col("unitcost"))
    names = F.array_compact(
        F.array(*(F.when(lack, name) for name, lack in lacks.items()))
    )
    return feed.filter(reduce(or_, lacks.values())).select(
        *FEED_ORDER, F.explode(names).alias("column_name")
    )


def repeated_transactions(feed: DataFrame) -> DataFrame:
    """Find ids used more than once in a file. One version is a plain repeat; more, a conflict."""
    keyed = feed.filter(F.col("txn_id").isNotNull())
    if should_prefilter(keyed):
        keyed = materialize(split_duplicate_candidates(keyed, *SALE_KEY)[0])
    repeated = find_duplicate_keys(keyed, SALE_KEY).drop("n_rows")
    versions = (
        lookup(keyed, repeated, SALE_KEY, "left_semi", spread=["line_no"])
        .groupBy("file_name", *TRANSACTION_VALUES)
        .agg(
            F.count("*").alias("n"),
            F.min("line_no").alias("low"),
            F.max("line_no").alias("high"),
        )
    )
    return versions.groupBy(*SALE_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("low").alias("first_line"),
        F.max("high").alias("last_line"),
    )


def find_foreign_key_violations(
    relations: Mapping[str, tuple[DataFrame, str, DataFrame]],
) -> DataFrame:
    """Report the orphans of several relations, each given as (rows, key, parents), in one table."""
    found = [
        find_orphan_keys(rows, key, parents).select(
            F.lit(name).alias("relation"),
            F.col(key).cast("string").alias("missing_value"),
            "n_rows",
        )
        for name, (rows, key, parents) in relations.items()
    ]
    return reduce(DataFrame.unionByName, found)
