"""Exact medians that, unlike `F.median`, never hold a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import running_totals


def weighted_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Return each group's median as a double, using `weight_col` as a frequency weight.

    The median of an even number of values is the mean of the middle two.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(F.sum(weight_col).alias("n"))
    cumulative = F.col("running_n")
    total = F.col("all_n")
    spans_midpoint = (2 * cumulative >= total) & (
        2 * (cumulative - F.col("n")) <= total
    )
    return (
        running_totals(histogram, [value_col], ["n"], group_cols)
        .filter(spans_midpoint)
        .groupBy(*group_cols)
        .agg(F.avg(F.col(value_col).cast("double")).alias(output_col))
    )
