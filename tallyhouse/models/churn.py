"""Churn prediction for active customers.

A customer is *active* on a date if they made a purchase in the preceding twelve months, and has
*churned* if they make none in the six months starting on that date. The model is a logistic
regression trained on snapshots of active customers from six and twelve months earlier, so all
training labels are known by the prediction date.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.sales import filter_purchases
from tallyhouse.schemas import REPORTING_YEARS
from tallyhouse.sources.scratch import checkpoint

_ACTIVE_MONTHS = 12
_HORIZON_MONTHS = 6

# The latest date whose prediction horizon falls entirely within the reporting years.
LAST_TESTABLE_DAY = date(REPORTING_YEARS[-1], 7, 1)


def predict_churn_risk(sales: DataFrame, as_of: date = LAST_TESTABLE_DAY) -> DataFrame:
    """Return the predicted `risk` and actual churn label of each customer active on `as_of`."""
    snapshots = checkpoint(_build_customer_snapshots(sales, as_of))
    is_current = F.col("as_of") == F.lit(as_of)
    risk = _fit_risk_model(snapshots.filter(~is_current))
    return snapshots.filter(is_current).select(
        "cust", "recency_days", "churned", risk.alias("risk")
    )


def _build_customer_snapshots(sales: DataFrame, as_of: date) -> DataFrame:
    """Build labeled snapshots of active customers at `as_of` and six and twelve months earlier."""
    snapshot_dates = [
        F.add_months(F.lit(as_of), -lag * _HORIZON_MONTHS) for lag in range(3)
    ]
    txn_date = F.col("txn_date")
    snapshot_date = F.col("as_of")
    age_days = F.when(txn_date < snapshot_date, F.datediff(snapshot_date, txn_date))
    return (
        filter_purchases(sales)
        .filter(txn_date >= F.add_months(snapshot_dates[-1], -_ACTIVE_MONTHS))
        .select("cust", "txn_date")
        .distinct()
        .withColumn("as_of", F.explode(F.array(*snapshot_dates)))
        .filter(txn_date >= F.add_months(snapshot_date, -_ACTIVE_MONTHS))
        .filter(txn_date < F.add_months(snapshot_date, _HORIZON_MONTHS))
        .groupBy("cust", "as_of")
        .agg(
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("oldest_days"),
            F.count(age_days).alias("order_days"),
            F.count_if(age_days <= 90).alias("recent_order_days"),
            F.bool_and(txn_date < snapshot_date).alias("churned"),
        )
        .filter(F.col("order_days") > 0)
    )


def _features() -> list[Column]:
    # Expected number of orders since the last one, at the customer's historical order rate.
    missed_orders = F.col("recency_days") * F.col("order_days") / F.col("oldest_days")
    return [
        F.col("recency_days") / 365,
        F.log("recency_days"),
        F.log("oldest_days"),
        F.log("order_days"),
        F.log1p("recent_order_days"),
        F.log1p(missed_orders),
    ]


def _fit_risk_model(snapshots: DataFrame) -> Column:
    """Return the fitted risk as an expression, or scaled recency if either class is missing."""
    if snapshots.select("churned").distinct().count() < 2:
        return F.col("recency_days") / 366
    training = snapshots.select(
        array_to_vector(F.array(_features())).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    # With so few features, Newton's method needs far fewer passes than `LogisticRegression`.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2).fit(
        training
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _features())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
