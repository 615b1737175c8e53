"""Product analytics: price history, basket affinity, customer concentration and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years
from tallyhouse.functions.money import exact_sum, share_of
from tallyhouse.operators.cooccurrence import find_frequent_pairs
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.medians import weighted_medians
from tallyhouse.plans.sales import filter_purchases
from tallyhouse.schemas import REPORTING_YEARS, SALE_KEY
from tallyhouse.sources.scratch import checkpoint, materialize


def price_history(sales: DataFrame) -> DataFrame:
    """Reconstruct each product's price periods from purchases with a positive price.

    The daily price is the mode, with ties going to the highest price, so a one-off discount doesn't
    start a new period. Days without sales don't end a period.
    """
    product_window = Window.partitionBy("prod").orderBy("txn_date")
    prev_price = F.lag("price").over(product_window)
    period_start = F.when(
        ~F.col("price").eqNullSafe(F.col("before")), F.struct("txn_date", "before")
    )
    return (
        filter_purchases(sales)
        .filter(F.col("price") > 0)
        .groupBy("txn_date", "prod", "price")
        .count()
        .groupBy("txn_date", "prod")
        .agg(F.max(F.struct("count", "price"))["price"].alias("price"))
        .withColumn("before", prev_price)
        .withColumn(
            "start", F.last(period_start, ignorenulls=True).over(product_window)
        )
        .groupBy("prod", "start", "price")
        .agg(F.max("txn_date").alias("last_date"), F.count("*").alias("sale_days"))
        .select(
            "prod",
            F.col("start.txn_date").alias("first_date"),
            "last_date",
            "price",
            F.col("start.before").alias("previous_price"),
            "sale_days",
        )
    )


def product_pair_affinity(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs bought by the same customer on the same day.

    A `lift` above 1 means the pair co-occurs more often than expected by chance.
    """
    basket_keys = ["txn_date", "cust"]
    basket_items = materialize(
        filter_purchases(sales).select(*basket_keys, "prod").distinct()
    )
    n_baskets = basket_items.agg(F.count_distinct(*basket_keys)).scalar()
    lift = F.col("n_both") / F.col("n_a") * n_baskets / F.col("n_b")
    return find_frequent_pairs(
        basket_items, basket_keys, "prod", min_baskets
    ).withColumn("lift", lift)


def customer_concentration(
    sales: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) and the top buyer per product and year.

    The index is the sum of the buyers' squared revenue shares. A buyer is a customer with positive
    net spend on the product in that year.
    """
    spent = F.col("spent")
    hhi = F.sum(F.pow(spent, 2)) / F.pow(F.sum(spent), 2)
    top_buyer = F.min(F.struct((-spent).alias("negated"), "cust"))
    return (
        sales.filter(in_years(years))
        .groupBy("prod", "year", "cust")
        .agg(F.sum("amount").alias("spent"))
        .filter(spent > 0)
        .groupBy("prod", "year")
        .agg(
            F.count("*").alias("n_buyers"),
            exact_sum(spent).alias("revenue"),
            F.least(hhi, F.lit(1.0)).alias("concentration"),
            top_buyer["cust"].alias("top_customer"),
            share_of(F.max(spent), F.sum(spent)).alias("top_share"),
        )
    )


def quantity_outliers(sales: DataFrame, mad_threshold: float = 10) -> DataFrame:
    """Flag purchases far above their product's median quantity as likely data entry errors.

    Distance is measured in median absolute deviations (MAD), which are robust to the outliers.
    """
    purchases = materialize(
        filter_purchases(sales).select(*SALE_KEY, "cust", "prod", "qty")
    )
    histogram = checkpoint(purchases.groupBy("prod", "qty").count())
    medians = weighted_medians(histogram, ["prod"], "qty", "count", "median_qty")
    deviations = lookup(
        histogram, medians, ["prod"], "inner", spread=["qty"]
    ).withColumn("distance", F.abs(F.col("qty") - F.col("median_qty")))
    stats = weighted_medians(
        deviations, ["prod", "median_qty"], "distance", "count", "deviation"
    )
    return (
        lookup(
            purchases,
            stats.filter(F.col("deviation") > 0),
            ["prod"],
            "inner",
            spread=SALE_KEY,
        )
        .filter(F.col("qty") > F.col("median_qty") + mad_threshold * F.col("deviation"))
        .select(*purchases.columns, "median_qty", "deviation")
    )
