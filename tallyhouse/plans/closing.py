"""Month-end close ledger, in which the figures of a closed month never change.

A sale is booked in the month its file was received, falling back to its transaction month. A
correction is booked in the month it was issued: it reverses the sale's previous version, and a
`put` books a replacement. Each version thus has one entry, plus a reversal when it is superseded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.corrections import deciding, usable_corrections
from tallyhouse.plans.sales import clean_sales
from tallyhouse.quality.deliveries import get_file_receipts
from tallyhouse.schemas import SALE_KEY
from tallyhouse.sources.scratch import checkpoint


def build_close_ledger(
    feed: DataFrame, register: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the change in sales, units and revenue per `sale_month` and `close_month`.

    `revenue_as_closed` is the sale month's revenue as of that close.
    """
    booked_corrections = usable_corrections(corrections).withColumn(
        "booked", _month_of(F.col("issued_at"))
    )
    # Only one correction per sale and month is kept, so the month count bounds the window size.
    reversal_month = F.lead("booked").over(
        Window.partitionBy(*SALE_KEY).orderBy("booked")
    )
    versions = checkpoint(
        deciding(booked_corrections, "booked").withColumn("reversed", reversal_month)
    )
    first_reversals = versions.groupBy(*SALE_KEY).agg(F.min("booked").alias("reversed"))

    file_receipts = get_file_receipts(register).drop("sender")
    sales = lookup(clean_sales(feed), first_reversals, SALE_KEY)
    sales = (
        lookup(sales, file_receipts, ["file_name"], spread=["txn_id"], usage=feed)
        .withColumn("booked", _month_of(F.coalesce("received_on", "txn_date")))
        .filter("reversed IS NULL OR booked < reversed")
    )

    columns = ("txn_date", "qty", "amount", "booked", "reversed")
    booked_versions = sales.select(*columns).union(
        versions.filter("kind = 'put'").select(*columns)
    )
    entries = booked_versions.selectExpr(
        "*", "stack(2, booked, 1L, reversed, -1L) AS (close_month, sign)"
    )
    running_window = Window.partitionBy("sale_month").orderBy("close_month")
    return (
        entries.filter(F.col("close_month").isNotNull())
        .groupBy(_month_of(F.col("txn_date")).alias("sale_month"), "close_month")
        .agg(
            F.sum("sign").alias("sales_change"),
            F.sum(F.col("sign") * F.col("qty")).alias("units_change"),
            exact_sum(F.expr("if(sign > 0, amount, -amount)")).alias("revenue_change"),
        )
        .filter("sales_change != 0 OR units_change != 0 OR revenue_change != 0")
        .withColumn("revenue_as_closed", F.sum("revenue_change").over(running_window))
    )


def _month_of(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")
