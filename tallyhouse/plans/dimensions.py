"""Dimension tables for products, countries, customers and reps.

All except reps are derived from the feed, including rows that are not sales. Surrogate ids are
consecutive from 1 and depend only on the feed order, so they are stable across rebuilds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month_first_date, parse_hire_date
from tallyhouse.functions.money import parse_price, price_is_missing
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import first_per_key, number_rows
from tallyhouse.schemas import FEED_ORDER, PRICE, SALE_KEY


def with_file_order(feed: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Add `file_rank` so dimensions process `file_names` first, as listed rather than by name."""
    position = F.array_position(F.lit(list(file_names)), F.col("file_name"))
    return feed.withColumn(
        "file_rank", F.when(position > 0, position).otherwise(len(file_names) + 1)
    )


def _first_occurrences(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the first row per key, with its feed position as the sortable struct `seen`."""
    order_by = [name for name in ("file_rank", *FEED_ORDER) if name in feed.columns]
    return first_per_key(feed, key, order_by).withColumn("seen", F.struct(*order_by))


def assign_ids_by_first_seen(
    df: DataFrame, id_col: str, id_offset: int = 0
) -> DataFrame:
    """Assign sequential ids in `seen` order, starting at `id_offset + 1`."""
    return (
        number_rows(df, ["seen"], id_col)
        .drop("seen")
        .withColumn(id_col, F.col(id_col) + id_offset)
    )


def build_products(feed: DataFrame) -> DataFrame:
    """Build the product dimension, with one id per name and price in order of first occurrence."""
    return assign_ids_by_first_seen(first_product_occurrences(feed), "product_id")


def first_product_occurrences(feed: DataFrame) -> DataFrame:
    """Return each product name and price with its first feed position as `seen`.

    Missing prices default to 0, and rows with invalid prices are dropped.
    """
    raw_price = F.col("unitcost")
    unit_cost = F.when(price_is_missing(raw_price), F.lit(0).cast(PRICE)).otherwise(
        parse_price(raw_price)
    )
    # A filter on the parsed price would be pushed down and parse every row of the feed.
    return (
        _first_occurrences(feed, ["prod", "unitcost"])
        .groupBy(F.col("prod").alias("product_name"), unit_cost.alias("unit_cost"))
        .agg(F.min(F.when(unit_cost.isNotNull(), F.col("seen"))).alias("seen"))
        .dropna(subset=["product_name", "seen"])
    )


def build_countries(feed: DataFrame) -> DataFrame:
    """Build the country dimension, with ids in order of first occurrence.

    Includes countries that are not any customer's home country.
    """
    return assign_ids_by_first_seen(first_country_occurrences(feed), "country_id")


def first_country_occurrences(feed: DataFrame) -> DataFrame:
    """Return each country with its first feed position as `seen`."""
    first_rows = _first_occurrences(
        feed.filter(F.col("country").isNotNull()), ["country"]
    )
    return first_rows.select(F.col("country").alias("country_name"), "seen")


def with_country(
    facts: DataFrame, countries: DataFrame, on: str = "country_id"
) -> DataFrame:
    """Join product facts to the country dimension, handling skew on the country key."""
    return lookup(
        facts, countries, [on], "inner", spread=["product_id", "year", "month"]
    )


def with_regions(df: DataFrame, regions: DataFrame | None) -> DataFrame:
    """Add the world `region` for each `country_name`, or null if unknown."""
    if regions is None:
        return df.withColumn("region", F.lit(None).cast("string"))
    region_lookup = regions.select(
        F.col("country").alias("country_name"), "region_name"
    )
    return df.join(region_lookup, "country_name", "left").select(
        *df.columns, F.col("region_name").alias("region")
    )


def get_home_countries(feed: DataFrame) -> DataFrame:
    """Return the first non-null `country_name` per `cust`, with its feed position as `seen`.

    All of a customer's revenue is attributed to this *home country*, regardless of later rows.
    """
    valid_rows = feed.filter(F.col("cust").isNotNull() & F.col("country").isNotNull())
    first_rows = _first_occurrences(valid_rows, ["cust"])
    return first_rows.select("cust", F.col("country").alias("country_name"), "seen")


def with_home_country(
    sales: DataFrame, home_countries: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add the customer's home country, as `country_name`, to sales derived from `feed`."""
    home_countries = home_countries.select("cust", "country_name")
    return lookup(sales, home_countries, ["cust"], "inner", spread=SALE_KEY, usage=feed)


def assign_customer_ids(home_countries: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign customer ids by home country, then first occurrence, starting at `id_offset + 1`."""
    return number_rows(home_countries, ["country_name", "seen"], "number").select(
        (F.col("number") + id_offset).alias("customer_id"),
        F.col("cust").alias("customer_name"),
        "country_name",
    )


def build_customers(customers: DataFrame, country_lookup: DataFrame) -> DataFrame:
    """Build the customer dimension by adding home country ids to `assign_customer_ids` output."""
    joined = lookup(
        customers, country_lookup, ["country_name"], "inner", spread=["customer_id"]
    )
    return joined.select("customer_id", "customer_name", "country_id", "country_name")


def build_reps(roster: DataFrame) -> DataFrame:
    """Build the rep dimension. Reps with an unparseable hire date are kept, with a null date."""
    return roster.select(
        "rep_id",
        F.col("rep_fn").alias("first_name"),
        F.col("rep_ln").alias("last_name"),
        F.col("rep_tr").alias("region"),
        F.col("rep_ph").alias("phone"),
        F.col("rep_cm").alias("commission_rate"),
        parse_hire_date(F.col("rep_hire_date")).alias("hire_date"),
    ).withColumn("hire_date_text", format_month_first_date("hire_date"))
