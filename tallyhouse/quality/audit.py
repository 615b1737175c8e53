"""Profiling, reconciliation and anomaly reports for auditing the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years
from tallyhouse.functions.money import exact_sum, line_total, price_is_missing
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import first_per_key, top_k_per_key
from tallyhouse.plans.roster import rep_days_with_terms
from tallyhouse.plans.sales import with_date_and_price
from tallyhouse.schemas import (
    FEED_ORDER,
    REPORTING_YEARS,
    SALE_KEY,
    TRANSACTION_COLUMNS,
)
from tallyhouse.sources.store import Snapshot

# 2**14 HyperLogLog registers give the distinct count a standard error of 0.8%.
_SKETCH_BITS = 14

_REVENUE_COLUMNS = {
    "products": None,
    "reps": None,
    "country_lookup": None,
    "customers": None,
    "sales": "amount",
    "product_facts": "total_revenue",
    "rep_facts": "total_revenue",
}


def profile_feed(feed: DataFrame) -> DataFrame:
    """Compute each raw column's null count, maximum length and approximate distinct count."""
    profiles = []
    for column in TRANSACTION_COLUMNS:
        value = F.col(column.name)
        max_length = (
            F.max(F.length(value))
            if column.type == "string"
            else F.lit(None).cast("int")
        )
        # Hash first because the sketch ignores empty strings, which count as a value here.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        profiles.append(
            F.struct(
                F.lit(column.name).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.count_if(value.isNull()).alias("n_null"),
                max_length.alias("max_length"),
                F.hll_sketch_estimate(sketch).alias("approx_distinct"),
            )
        )
    return feed.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def reconcile(
    feed: DataFrame, sales: DataFrame, product_facts: DataFrame, rep_facts: DataFrame
) -> DataFrame:
    """Count rows and sum revenue per year at each stage, to show where either is lost.

    Feed rows with an invalid date have a null year; those missing a quantity or price contribute 0.
    """
    parsed_feed = with_date_and_price(feed).withColumn("year", F.year("txn_date"))
    stages = {
        "feed": (parsed_feed, line_total(F.col("qty"), F.col("price"))),
        "sales": (sales, F.col("amount")),
        "product_facts": (product_facts, F.col("total_revenue")),
        "rep_facts": (rep_facts, F.col("total_revenue")),
    }
    totals = [
        df.groupBy(F.lit(stage).alias("stage"), "year").agg(
            F.count("*").alias("n_rows"), exact_sum(revenue).alias("revenue")
        )
        for stage, (df, revenue) in stages.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def table_sizes(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each main table in a build, with total revenue where applicable."""
    sizes = [
        snapshot.read(table).select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("n_rows"),
            (exact_sum(revenue_column) if revenue_column else F.lit(None)).alias(
                "revenue"
            ),
        )
        for table, revenue_column in _REVENUE_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, sizes)


def find_country_conflicts(sales: DataFrame, home_countries: DataFrame) -> DataFrame:
    """Aggregate sales whose country differs from the home country they are attributed to."""
    totals = sales.groupBy("cust", F.col("country").alias("sale_country")).agg(
        F.count("*").alias("n_sales"),
        exact_sum("amount").alias("revenue"),
        F.min("txn_date").alias("first_date"),
    )
    return (
        totals.join(
            home_countries.withColumnRenamed("country_name", "home_country"), "cust"
        )
        .filter(F.col("sale_country") != F.col("home_country"))
        .select(
            "cust", "sale_country", "home_country", "n_sales", "revenue", "first_date"
        )
    )


def find_off_roster_sales(
    sales: DataFrame, roster: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate each rep's sales flagged as before_hiring, after_leaving or not_on_roster.

    Uses the hire date in effect on the sale date, from the latest update or else from the roster.
    """
    problem = (
        F.when(F.col("on_roster").isNull(), "not_on_roster")
        .when(~F.col("on_roster"), "after_leaving")
        .when(F.col("txn_date") < F.col("hire_date"), "before_hiring")
    )
    return (
        rep_days_with_terms(sales, roster, updates)
        .filter(problem.isNotNull())
        .groupBy("rep_id", problem.alias("problem"))
        .agg(
            F.sum("n_sales").alias("n_sales"),
            exact_sum("amount").alias("revenue"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )


def impute_missing_prices(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Impute each missing price from the product's last positive price as of the sale date."""
    missing_price = feed.filter(price_is_missing(F.col("unitcost"))).dropna(
        subset=["prod", "qty"]
    )
    unpriced = with_date_and_price(missing_price).dropna(subset=["txn_date"])
    closing_prices = first_per_key(
        sales.filter(F.col("price") > 0),
        ["prod", "txn_date"],
        [F.desc(c) for c in FEED_ORDER],
    ).select(
        "prod",
        F.col("txn_date").alias("price_date"),
        F.col("price").alias("estimated_price"),
    )

    product_dates = unpriced.select("prod", "txn_date").distinct()
    estimates = join_as_of(
        product_dates, closing_prices, ["prod"], "txn_date", "price_date"
    )
    return lookup(unpriced, estimates, product_dates.columns, spread=FEED_ORDER).select(
        *FEED_ORDER,
        "prod",
        "price_date",
        "estimated_price",
        line_total(F.col("qty"), F.col("estimated_price")).alias("estimated_amount"),
    )


def sample_per_rep(
    sales: DataFrame,
    sample_size: int = 5,
    seed: int = 0,
    years: range = REPORTING_YEARS,
) -> DataFrame:
    """Return a random sample of sales, stratified by rep and year. `sales` is read twice.

    Sales are ranked by a hash of their key, so a seed gives the same sample for any storage layout.
    """
    stratum = ["rep_id", "year"]
    sales = sales.filter(in_years(years))
    sizes = sales.groupBy(*stratum).agg(F.count("*").alias("stratum_sales"))
    key_hash = F.xxhash64(F.lit(seed), *SALE_KEY)
    return (
        top_k_per_key(sales, stratum, [key_hash, *SALE_KEY], sample_size, "draw_no")
        .join(sizes, stratum)
        .select(*stratum, "draw_no", "stratum_sales", *SALE_KEY, "amount")
    )
