"""Regression models of order size: price elasticity and rep effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.sales import filter_purchases
from tallyhouse.schemas import REPORTING_YEARS
from tallyhouse.sources.scratch import checkpoint, materialize

# Maximum absolute error of any effect when the solver converges.
_TOLERANCE = 1e-4


def fit_price_elasticity(
    sales: DataFrame, min_sales: int = 30, years: range = REPORTING_YEARS
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each product."""
    y, x = F.log("qty"), F.log("price")
    return (
        filter_purchases(sales)
        .filter(in_years(years) & (F.col("price") > 0))
        .groupBy("prod")
        .agg(
            F.count("*").alias("n_sales"),
            F.count_distinct("price").alias("n_prices"),
            F.regr_slope(y, x).alias("elasticity"),
            F.regr_intercept(y, x).alias("intercept"),
            (F.min("qty") < F.max("qty")).alias("varies"),
        )
        .filter(
            (F.col("n_sales") >= min_sales) & (F.col("n_prices") > 1) & F.col("varies")
        )
        .drop("varies")
    )


def fit_rep_effects(
    sales: DataFrame, penalty: float = 10, years: range = REPORTING_YEARS
) -> DataFrame:
    """Estimate each rep's multiplicative effect on order size, controlling for product mix.

    Ridge regression fits centred log quantity as a rep effect plus a product effect. Rep effects
    have a closed form given the product effects, which reduces the system to one equation per
    product. Each solver iteration is one pass over the totals per rep and product.
    """
    rep_product_totals = _aggregate_by_rep_and_product(
        filter_purchases(sales).filter(in_years(years)), penalty
    )
    equations = rep_product_totals.groupBy("prod").agg(
        (F.sum("n") + penalty).alias("weight"),
        F.sum(F.col("y") - F.col("n") * F.col("rep_y") / F.col("rep_weight")).alias(
            "target"
        ),
    )
    product_contribution = F.sum(F.col("n") * F.col("effect"))
    return (
        lookup(
            rep_product_totals,
            _solve_conjugate_gradient(rep_product_totals, equations, penalty),
            ["prod"],
            "inner",
            spread=["rep_id"],
        )
        .groupBy("rep_id")
        .agg(
            F.sum("n").alias("n_sales"),
            F.exp((F.sum("y") - product_contribution) / (F.sum("n") + penalty)).alias(
                "size_factor"
            ),
        )
    )


def _aggregate_by_rep_and_product(sales: DataFrame, penalty: float) -> DataFrame:
    """Compute the sale count (`n`) and sum of centred log quantities (`y`) per rep and product."""
    totals = checkpoint(
        sales.groupBy("rep_id", "prod").agg(
            F.count("*").alias("n"), F.sum(F.log("qty")).alias("y")
        )
    )
    mean = totals.agg(F.sum("y") / F.sum("n")).scalar()
    rep_window = Window.partitionBy("rep_id")
    centred = totals.withColumn("y", F.col("y") - F.col("n") * mean)
    return materialize(
        centred.withColumns(
            {
                "rep_weight": F.sum("n").over(rep_window) + penalty,
                "rep_y": F.sum("y").over(rep_window),
            }
        )
    )


def _solve_conjugate_gradient(
    rep_product_totals: DataFrame, equations: DataFrame, penalty: float
) -> DataFrame:
    """Run preconditioned conjugate gradient, storing vectors as columns with one row per product.

    The system is diagonally dominant by a margin of at least `penalty`, so the largest absolute
    residual divided by `penalty` bounds the error of every effect.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    weight = F.col("weight")
    state = materialize(
        equations.withColumnRenamed("target", "residual").withColumns(
            {"effect": F.lit(0.0), "direction": F.lit(0.0)}
        )
    )
    previous_norm = float("inf")
    while True:
        norm, max_residual = state.agg(
            F.sum(residual * residual / weight), F.max(F.abs(residual))
        ).first()
        if (max_residual or 0) <= _TOLERANCE * penalty:
            return state.select("prod", "effect")
        state = state.withColumn(
            "direction", residual / weight + norm / previous_norm * direction
        )

        rep_response = F.sum(F.col("n") * direction).over(Window.partitionBy("rep_id"))
        rep_corrections = (
            lookup(
                rep_product_totals,
                state.select("prod", "direction"),
                ["prod"],
                "inner",
                spread=["rep_id"],
            )
            .withColumn("absorbed", F.col("n") * rep_response / F.col("rep_weight"))
            .groupBy("prod")
            .agg(F.sum("absorbed").alias("absorbed"))
        )
        state = materialize(state.join(rep_corrections, "prod"))
        matvec = weight * direction - F.col("absorbed")
        step_size = norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("absorbed")
        previous_norm = norm
