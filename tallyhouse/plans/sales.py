"""Validation and deduplication of sales.

A *sale* is a feed row with no missing values, a valid date and a valid price. Valid rows are
deduplicated by transaction id within each file, keeping the first. Returns, zero amounts and
sales by reps who aren't on the roster are all included.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_sale_date
from tallyhouse.functions.money import line_total, parse_price, price_is_missing
from tallyhouse.operators.lookup import lookup, should_prefilter
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.repeats import split_duplicate_candidates
from tallyhouse.schemas import FEED_ORDER, SALE_KEY, TRANSACTION_VALUES
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import materialize

# Row-level validation errors, in the order in which they are checked.
ROW_ERRORS = ("bad_date", "missing_value", "bad_price")

SALE_VALUES = ("txn_date", "cust", "prod", "qty", "price", "country", "rep_id")
SALE_COLUMNS = (*FEED_ORDER, "txn_id", *SALE_VALUES, "amount", "year")
REJECT_COLUMNS = (*FEED_ORDER, *TRANSACTION_VALUES, "reason")


def _parse_date_and_price() -> dict[str, Column]:
    date = parse_sale_date(F.col("date_text"))
    price = parse_price(F.col("unitcost"))
    return {"txn_date": date, "price": price}


def with_date_and_price(df: DataFrame) -> DataFrame:
    """Add the parsed `txn_date` and `price`, each null where the raw string is invalid."""
    return df.withColumns(_parse_date_and_price())


def _is_complete() -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in TRANSACTION_VALUES))


def first_row_error() -> Column:
    """Return the first validation error for a row from `with_date_and_price`, or null if valid."""
    return (
        F.when(F.col("txn_date").isNull(), "bad_date")
        .when(~_is_complete() | price_is_missing(F.col("unitcost")), "missing_value")
        .when(F.col("price").isNull(), "bad_price")
    )


def with_amount_and_year(df: DataFrame) -> DataFrame:
    """Add the exact `amount` and the `year` to rows with a parsed date and price."""
    amount = line_total(F.col("qty"), F.col("price"))
    return df.withColumns({"amount": amount, "year": F.year("txn_date")})


def clean_sales(feed: DataFrame) -> DataFrame:
    """Return the feed's sales with their `txn_date`, `year`, `price` and exact `amount`.

    A small feed needs one scan and one shuffle of only the columns used downstream. For a large
    feed, only rows with a potentially duplicate key are shuffled.
    """
    if not should_prefilter(feed):
        return _first_valid_rows(feed.filter(_is_complete()))
    candidates, unique_rows = (
        df.filter(_is_complete()) for df in split_duplicate_candidates(feed, *SALE_KEY)
    )
    return _first_valid_rows(candidates).union(_valid_rows(unique_rows))


def _valid_rows(complete_rows: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, so each row is parsed only once.
    values = F.struct(
        *(value.alias(name) for name, value in _parse_date_and_price().items())
    )
    parsed = complete_rows.select(
        *FEED_ORDER, *TRANSACTION_VALUES, F.inline(F.array(values))
    )
    return with_amount_and_year(parsed.dropna(subset=["txn_date", "price"])).select(
        *SALE_COLUMNS
    )


def _first_valid_rows(complete_rows: DataFrame) -> DataFrame:
    # Invalid rows sort last and are dropped afterwards. Dropping them first would make Spark
    # parse each row once for the filter and again for the result.
    parsed = with_date_and_price(complete_rows).withColumn(
        "invalid", F.col("txn_date").isNull() | F.col("price").isNull()
    )
    deduplicated = first_per_key(parsed, SALE_KEY, ["invalid", "line_no"])
    return with_amount_and_year(deduplicated.filter(~F.col("invalid"))).select(
        *SALE_COLUMNS
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction feed from `data_dir` and return its clean sales."""
    return clean_sales(Feeds(spark, data_dir).transactions())


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Filter out returns and zero-quantity sales."""
    return sales.filter(F.col("qty") > 0)


def screen(feed: DataFrame) -> DataFrame:
    """Validate every feed row, adding a rejection `reason` that is null for valid sales.

    The reason is the first that applies: bad_date, missing_value, bad_price, duplicate_key.
    For a large feed, only rows with a potentially duplicate key are shuffled.
    """
    if not should_prefilter(feed):
        return _validate_with_duplicate_check(feed)
    candidates, unique_rows = split_duplicate_candidates(feed, *SALE_KEY)
    validated = with_date_and_price(unique_rows).withColumn("reason", first_row_error())
    return _validate_with_duplicate_check(materialize(candidates)).unionByName(
        validated
    )


def _validate_with_duplicate_check(feed: DataFrame) -> DataFrame:
    validated = with_date_and_price(feed).withColumn("fault", first_row_error())
    duplicate_keys = (
        validated.withColumn(
            "sound_line", F.when(F.col("fault").isNull(), F.col("line_no"))
        )
        .groupBy(*SALE_KEY)
        .agg(
            F.min("sound_line").alias("first_line"),
            F.count("sound_line").alias("n_sound"),
        )
        .filter(F.col("n_sound") > 1)
        .drop("n_sound")
    )
    duplicate_reason = F.when(F.col("line_no") > F.col("first_line"), "duplicate_key")
    return (
        lookup(validated, duplicate_keys, SALE_KEY, spread=["line_no"])
        .withColumn("reason", F.coalesce("fault", duplicate_reason))
        .drop("fault", "first_line")
    )


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
