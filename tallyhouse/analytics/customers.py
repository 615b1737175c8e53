"""Customer analytics: segmentation, cohort retention and rep reassignments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years, quarters_between
from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.ranking import (
    count_peers,
    number_rows,
    running_totals,
    with_previous_row,
)
from tallyhouse.plans.sales import filter_purchases
from tallyhouse.schemas import EXACT_MONEY, FEED_ORDER, REPORTING_YEARS
from tallyhouse.sources.scratch import checkpoint


def abc_classes(sales: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Rank customers with positive revenue and assign ABC classes.

    Class A covers the first 80% of cumulative revenue, B the next 15% and C the rest.
    """
    customers = (
        sales.filter(in_years(years))
        .groupBy("cust")
        .agg(exact_sum("amount").alias("revenue"), F.lit(1).alias("customers"))
        .filter(F.col("revenue") > 0)
    )
    ranked = running_totals(
        customers, [F.desc("revenue"), "cust"], ["revenue", "customers"]
    )
    preceding_revenue = F.col("running_revenue") - F.col("revenue")
    total = F.col("all_revenue")
    return ranked.select(
        "cust",
        F.col("running_customers").alias("rank_no"),
        "revenue",
        F.col("running_revenue").cast(EXACT_MONEY).alias("cumulative_revenue"),
        F.when(preceding_revenue * 100 < total * 80, "A")
        .when(preceding_revenue * 100 < total * 95, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def rfm_scores(sales: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and revenue, as of the end of `years`.

    Each score is the customer's quintile among all buyers; ties get the same score.
    """
    customers = checkpoint(
        filter_purchases(sales)
        .filter(in_years(years))
        .groupBy("cust")
        .agg(
            F.datediff(F.lit(date(years.stop, 1, 1)), F.max("txn_date")).alias(
                "recency_days"
            ),
            F.count_distinct("txn_date").alias("order_days"),
            exact_sum("amount").alias("revenue"),
        )
    )
    metrics = {
        "r": -F.col("recency_days"),
        "f": F.col("order_days"),
        "m": F.col("revenue"),
    }
    unpivoted = customers.select(
        "*", F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
    )
    score = (1 + F.expr("5 * n_lower div n_peers")).cast("int")
    return (
        count_peers(unpivoted, "merit", ["measure"], spread=["cust"])
        .groupBy(*customers.columns)
        .agg(
            *(
                F.max(F.when(F.col("measure") == index, score)).alias(f"{metric}_score")
                for index, metric in enumerate(metrics)
            )
        )
    )


def cohorts(sales: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Compute quarterly retention and revenue for cohorts defined by first purchase quarter."""
    cohort = F.min("quarter").over(Window.partitionBy("cust"))
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return (
        filter_purchases(sales)
        .filter(in_years(years))
        .groupBy("cust", F.trunc("txn_date", "quarter").alias("quarter"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort", cohort)
        .groupBy(
            "cohort", quarters_between("quarter", "cohort").alias("quarters_since")
        )
        .agg(F.count("*").alias("n_active"), exact_sum("amount").alias("revenue"))
        .select(
            "cohort",
            "quarters_since",
            cohort_size.alias("cohort_size"),
            "n_active",
            (F.col("n_active") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def rep_reassignments(sales: DataFrame) -> DataFrame:
    """List each sale whose rep differs from the rep on the customer's previous sale.

    This compares individual sales rather than daily aggregates, so a large customer's rows are
    distributed across tasks to avoid skew.
    """
    order_by = ["txn_date", *FEED_ORDER]
    customer_sales = sales.select("cust", *order_by, "rep_id")
    lagged = with_previous_row(
        customer_sales, ["rep_id", "txn_date"], order_by, ["cust"]
    )
    changes = checkpoint(lagged.filter(F.col("rep_id") != F.col("previous.rep_id")))
    return number_rows(changes, order_by, "handover_no", ["cust"]).select(
        "cust",
        "handover_no",
        "txn_date",
        F.col("previous.rep_id").alias("from_rep"),
        F.col("rep_id").alias("to_rep"),
        F.datediff("txn_date", "previous.txn_date").alias("gap_days"),
    )
