"""Minimum covariance determinant estimates for every group at once, in built-in functions only.

The estimate is the mean and covariance of the share of a group's points that lie closest together,
so the other points can't pull it, however far off they are. It is found by concentration steps
(Rousseeuw and Van Driessen, 1999): keep the points nearest to the present estimate, estimate
again, and stop when the determinant no longer falls. The start is the coordinates' medians.

A step sums the points' moments by rings of distance before the shuffle, and takes rings from the
inside until it has its share. All points count, and no group's points meet in a task.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import checkpoint

# A ring is about 3% wider than the one within it. Doubles leave room for at most 12,000 rings.
_DISTANCE_BINS_PER_LOG = 16
_NORMAL_IQR = 1.349


def robust_estimates(
    points: DataFrame,
    floors: Sequence[float],
    *,
    support: float = 0.75,
    min_points: int = 50,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return `group`, `center` and `precision` (the inverse covariance, row by row).

    Args:
        points: a `group` and an array `x` of finite doubles, none of them null.
        floors: for each coordinate, a positive spread that is added to the estimated one. It keeps
            the covariance invertible where most points have the same value.
        support: the share of each group that the estimate rests on.
        min_points: smaller groups get no estimate.
        tolerance: a group is finished once a step lowers its log determinant by less.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0 or tolerance <= 0:
        raise ValueError(
            "support must be from 0.5 to below 1, floors and tolerance positive"
        )
    estimates = _initial_estimates(points, floors, min_points)
    finished = []
    while True:
        estimates = checkpoint(_concentration_step(points, estimates, floors, support))
        still_falling = F.col("fall") >= tolerance
        finished.append(
            estimates.filter(~still_falling).select("group", "center", "precision")
        )
        estimates = estimates.filter(still_falling)
        if not estimates.count():
            return reduce(DataFrame.union, finished)


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `x` under `center` and `precision`."""
    terms = (
        f"{1 + (i < j)} * precision[{i * dimensions + j}]"
        f" * (x[{i}] - center[{i}]) * (x[{j}] - center[{j}])"
        for i, j in _pairs(dimensions)
    )
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the squared distance within which that share of a normal distribution lies."""
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        below = _chi_square_cdf(middle, degrees) < probability
        low, high = (middle, high) if below else (low, middle)
    return low


def _chi_square_cdf(limit: float, degrees: int) -> float:
    """Sum the series of the lower incomplete gamma function."""
    shape, half = degrees / 2, limit / 2
    logs = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(1000)
    )
    return sum(map(math.exp, logs))


def _pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _initial_estimates(
    points: DataFrame, floors: Sequence[float], min_points: int
) -> DataFrame:
    """Start from each coordinate's quartiles, read off a histogram with bins of half its floor."""
    axes = range(len(floors))
    binned = (F.round(F.col("x")[i] / (floors[i] / 2)) * (floors[i] / 2) for i in axes)
    values = points.select(
        "group", F.posexplode(F.array(*binned)).alias("axis", "value")
    )
    ascending = Window.partitionBy("group", "axis").orderBy("value")
    whole = ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    histogram = (
        values.groupBy("group", "axis", "value")
        .count()
        .withColumns(
            {"through": F.sum("count").over(ascending), "n": F.sum("count").over(whole)}
        )
        .filter(F.col("n") >= min_points)
    )

    def quartile(axis: int, number: int) -> str:
        return (
            f"min(value) FILTER (WHERE axis = {axis} AND 4 * through >= {number} * n)"
        )

    spreads = [f"({quartile(i, 3)} - {quartile(i, 1)}) / {_NORMAL_IQR}D" for i in axes]
    diagonal = [f"1 / (pow({spreads[i]}, 2) + {floors[i] ** 2}D)" for i in axes]
    cells = (diagonal[i] if i == j else "0D" for i in axes for j in axes)
    return histogram.groupBy("group").agg(
        F.expr(f"array({', '.join(quartile(i, 2) for i in axes)}) AS center"),
        F.expr(f"array({', '.join(cells)}) AS precision"),
        F.lit(math.inf).alias("log_determinant"),
    )


def _concentration_step(
    points: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Estimate again from the nearest points, and say by how much the log determinant `fall`s."""
    size, axes = len(floors), range(len(floors))
    moments = {f"m{i}": f"x[{i}]" for i in axes}
    moments |= {f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _pairs(size)}
    ring = F.floor(_DISTANCE_BINS_PER_LOG * F.log1p(squared_mahalanobis_distance(size)))
    rings = (
        lookup(points, estimates, ["group"], "inner", spread=["x"])
        .groupBy("group", F.col("log_determinant").alias("before"), ring.alias("ring"))
        .agg(
            F.count("*").alias("n"),
            *(F.expr(f"sum({v}) AS {m}") for m, v in moments.items()),
        )
    )

    outward = Window.partitionBy("group").orderBy("ring")
    everywhere = outward.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    missing = (
        support * F.sum("n").over(everywhere) - F.sum("n").over(outward) + F.col("n")
    )
    # The ring in which the share is reached counts in part.
    taken = rings.withColumn("share", F.least(missing / F.col("n"), F.lit(1.0))).filter(
        "share > 0"
    )
    means = taken.groupBy("group", "before").agg(
        *(F.expr(f"sum(share * {m}) / sum(share * n) AS {m}") for m in moments)
    )

    # Without its outer points, a normal distribution looks narrower than it is by this factor.
    widening = support / _chi_square_cdf(chi_square_quantile(support, size), size + 2)
    cells = (
        f"{widening}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {floors[i] ** 2 * (i == j)}D"
        for i in axes
        for j in axes
    )
    inverted = means.select(
        "group",
        "before",
        F.array(*(f"m{i}" for i in axes)).alias("center"),
        _invert(F.expr(f"array({', '.join(cells)})"), size).alias("inverse"),
    )
    return inverted.selectExpr(
        "group",
        "center",
        "inverse.cells AS precision",
        "inverse.log_determinant",
        "before - inverse.log_determinant AS fall",
    )


def _invert(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix in place, by Gauss-Jordan steps along its diagonal."""

    def state(cells: Column, log_determinant: Column) -> Column:
        return F.struct(cells.alias("cells"), log_determinant.alias("log_determinant"))

    def eliminate(before: Column, k: Column) -> Column:
        pivot = before.cells[k * size + k]

        def updated(value: Column, at: Column) -> Column:
            i, j = (at / size).cast("int"), at % size
            in_row = F.when(j == k, 1.0).otherwise(before.cells[k * size + j]) / pivot
            elsewhere = (
                F.when(j == k, 0.0).otherwise(value)
                - before.cells[i * size + k] * in_row
            )
            return F.when(i == k, in_row).otherwise(elsewhere)

        return state(
            F.transform(before.cells, updated), before.log_determinant + F.log(pivot)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(size - 1)), state(matrix, F.lit(0.0)), eliminate
    )
