"""Order analytics per customer and product: reorder intervals, spikes and return matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years
from tallyhouse.operators.as_of import join_as_of
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.plans.sales import filter_purchases
from tallyhouse.schemas import FEED_ORDER, REPORTING_YEARS, SALE_KEY
from tallyhouse.sources.scratch import materialize


def _daily_order_quantities(sales: DataFrame) -> DataFrame:
    return (
        filter_purchases(sales)
        .groupBy("cust", "prod", "txn_date")
        .agg(F.sum("qty").alias("units"))
    )


def reorder_intervals(sales: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Compute the median reorder interval and next due date per customer and product.

    Only pairs with at least three order days are included.
    """
    prev_date = F.lag("txn_date").over(
        Window.partitionBy("cust", "prod").orderBy("txn_date")
    )
    return (
        _daily_order_quantities(sales.filter(in_years(years)))
        .withColumn("gap", F.datediff("txn_date", prev_date))
        .filter(F.col("gap").isNotNull())
        .groupBy("cust", "prod")
        .agg(
            (F.count("*") + 1).alias("order_days"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("txn_date").alias("last_date"),
        )
        .filter(F.col("order_days") >= 3)
        .withColumn(
            "next_due", F.date_add("last_date", F.ceil("median_gap").cast("int"))
        )
    )


def detect_order_spikes(
    sales: DataFrame, lookback_days: int = 90, factor: int = 3
) -> DataFrame:
    """Return order days whose units exceed `factor` times the trailing mean per order day.

    The lookback window must contain at least three order days for the customer and product.
    """
    lookback_window = (
        Window.partitionBy("cust", "prod")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-lookback_days, -1)
    )
    history_days = F.col("history_days")
    history_units = F.col("history_units")
    return (
        _daily_order_quantities(sales)
        .select(
            "*",
            F.count("*").over(lookback_window).alias("history_days"),
            F.sum("units").over(lookback_window).alias("history_units"),
        )
        .filter(
            (history_days >= 3)
            & (F.col("units") * history_days > factor * history_units)
        )
    )


def match_returns_to_purchases(sales: DataFrame, max_days: int = 90) -> DataFrame:
    """Match each return to the latest purchase within `max_days` by customer, product and price."""
    join_keys = ["cust", "prod", "price"]
    sales = materialize(
        sales.select(*FEED_ORDER, "txn_id", *join_keys, "txn_date", "qty", "amount")
    )
    returns = sales.filter(F.col("qty") < 0)
    return_dates = returns.select(*join_keys, "txn_date").distinct()

    return_keys = return_dates.select(join_keys).distinct()
    candidates = lookup(
        filter_purchases(sales),
        return_keys,
        join_keys,
        "left_semi",
        spread=SALE_KEY,
        sparse=True,
    )
    latest_per_day = first_per_key(
        candidates, return_dates.columns, [F.desc(c) for c in FEED_ORDER]
    ).select(
        *join_keys,
        F.col("txn_date").alias("bought_on"),
        F.struct(*SALE_KEY, "qty").alias("purchase"),
    )
    days_between = F.datediff("txn_date", "bought_on")
    matches = join_as_of(
        return_dates, latest_per_day, join_keys, "txn_date", "bought_on"
    )
    matches = matches.filter(days_between <= max_days)
    return lookup(returns, matches, return_dates.columns, spread=SALE_KEY).select(
        *SALE_KEY,
        "amount",
        F.col("purchase.file_name").alias("match_file"),
        F.col("purchase.txn_id").alias("match_txn_id"),
        days_between.alias("days_between"),
        (F.col("qty") + F.col("purchase.qty") < 0).alias("exceeds_purchase"),
    )
