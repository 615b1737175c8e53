"""Approximate analytics using fixed-size, mergeable sketches to avoid shuffling sales rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.sales import filter_purchases
from tallyhouse.schemas import AMOUNT, REPORTING_YEARS, SALE_KEY
from tallyhouse.sources.scratch import checkpoint

# Sketches of 2**13 entries count distinct values with a standard error of about 1.1%.
_SKETCH_BITS = 13

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Below this magnitude, an amount with four decimal places round-trips through a double exactly.
_MAX_EXACT_DOUBLE_AMOUNT = 1e11


def monthly_customer_sketches(
    sales: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Build a HyperLogLog sketch of customers (at most 8 KB) for each product and month."""
    return (
        sales.filter(in_years(years))
        .groupBy("prod", "year", F.month("txn_date").alias("month"))
        .agg(
            F.count("*").alias("n_sales"),
            F.hll_sketch_agg(F.xxhash64("cust"), _SKETCH_BITS).alias("customers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate each product's monthly, yearly and overall distinct customers from the sketches."""
    periods = F.array(
        F.format_string("%d-%02d", "year", "month"),
        F.col("year").cast("string"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("prod", "period")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def customer_retention(sales: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Estimate each product's retained, acquired and churned buyers year over year.

    Theta sketches support set intersection and difference directly, so no estimate is negative.
    """
    yearly = (
        filter_purchases(sales)
        .filter(in_years(years))
        .groupBy("prod", F.col("year").alias("bought_in"))
        .agg(F.theta_sketch_agg(F.xxhash64("cust"), _SKETCH_BITS).alias("buyers"))
    )

    def merge_buyer_sketches(years_back: int) -> Column:
        year_sketch = F.when(F.col("years_back") == years_back, F.col("buyers"))
        return F.theta_union_agg(year_sketch, _SKETCH_BITS)

    current = merge_buyer_sketches(0)
    previous = merge_buyer_sketches(1)
    return (
        yearly.withColumn("years_back", F.explode(F.lit([0, 1])))
        .withColumn("year", F.col("bought_in") + F.col("years_back"))
        .filter(in_years(years[1:]))
        .groupBy("prod", "year")
        .agg(
            F.theta_sketch_estimate(F.theta_intersection(current, previous)).alias(
                "approx_kept"
            ),
            F.theta_sketch_estimate(F.theta_difference(current, previous)).alias(
                "approx_won"
            ),
            F.theta_sketch_estimate(F.theta_difference(previous, current)).alias(
                "approx_lost"
            ),
        )
    )


def sale_quantiles(sales: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per transaction country and year.

    Each estimate is an amount present in the data. The sketch stores doubles, so if an estimate is
    too large to cast back to decimal exactly, a second pass looks up the original amounts.
    """
    group_keys = ["country", "year"]
    sales = sales.filter(in_years(years)).withColumn(
        "size", F.col("amount").cast("double")
    )
    quantile_agg = F.percentile_approx(
        "size", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = checkpoint(
        sales.groupBy(*group_keys).agg(
            F.count("*").alias("n_sales"), quantile_agg.alias("sizes")
        )
    )
    quantile_cols = {
        name: F.col("sizes")[index] for index, name in enumerate(QUANTILES)
    }
    if estimates.filter(
        F.exists("sizes", lambda x: F.abs(x) >= _MAX_EXACT_DOUBLE_AMOUNT)
    ).isEmpty():
        amounts = (
            quantile.cast(AMOUNT).alias(name)
            for name, quantile in quantile_cols.items()
        )
        return estimates.select(*group_keys, "n_sales", *amounts)
    amounts = (
        F.min(F.when(F.col("size") == quantile, F.col("amount"))).alias(name)
        for name, quantile in quantile_cols.items()
    )
    sales_with_estimates = lookup(
        sales, estimates, group_keys, "inner", spread=SALE_KEY
    )
    return sales_with_estimates.groupBy(*group_keys, "n_sales").agg(*amounts)


def heavy_hitters(sales: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Find customer and product pairs with at least 1 / `support_denominator` of all transactions.

    The counts are exact. Getting exact counts with a frequent-items sketch would take a second
    pass over the sales, which costs more than shuffling the partial aggregates.
    """
    pairs = sales.groupBy("cust", "prod").agg(F.count("*").alias("approx_sales"))
    total = pairs.agg(F.sum("approx_sales")).scalar()
    return pairs.withColumn("total_sales", total).filter(
        F.col("approx_sales") * support_denominator >= F.col("total_sales")
    )
