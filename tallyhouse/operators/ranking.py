"""Ranks, running totals and lags that scale to groups of any size.

A plain window sends each group to a single task. Top-k queries avoid that bottleneck, because
each task can drop rows outside its local top k before the shuffle. The other operators
range-partition the rows evenly, process each partition independently, and then carry a summary
of each partition over to the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import checkpoint

Order = Sequence[Column | str]


def top_k_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Order, k: int, output_col: str
) -> DataFrame:
    """Return the first `k` rows per key, numbered from 1 in `output_col`.

    For k below 1,000 Spark plans a partial `WindowGroupLimit`: each task shuffles at most `k` rows
    per key, regardless of its input size.
    """
    # Partition by a hash first so that the sorts compare numbers instead of long strings.
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(key[0]), *key).orderBy(*order_by)
    )
    return rows.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def first_per_key(rows: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key."""
    return top_k_per_key(rows, key, order_by, 1, "_position").drop("_position")


def _range_partition(
    rows: DataFrame, order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Range-partition rows, adding the ordered partition id `_range` and null-safe key `_group`.

    Range boundaries are sampled, so the checkpoint ensures all readers see the same partitioning.
    """
    return checkpoint(
        rows.repartitionByRange(*within, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_group": F.struct(*within) if within else F.lit(0),
            }
        )
    )


def _count_ranges(partitioned: DataFrame) -> int:
    return max(1, partitioned.rdd.getNumPartitions())


def _repartition_by_range_id(partitioned: DataFrame) -> DataFrame:
    """Assign one range per task before a window. Hash partitioning would assign them unevenly."""
    n_ranges = _count_ranges(partitioned)
    return (
        partitioned.repartitionById(n_ranges, "_range")
        if n_ranges > 1
        else partitioned.coalesce(1)
    )


def running_totals(
    rows: DataFrame,
    order_by: Order,
    measures: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """For each measure m, add the inclusive running total `running_m` and the group total `all_m`.

    `order_by` must be unique within each group, and measures must not be null.
    """
    partitioned = _range_partition(rows, order_by, within)
    range_window = Window.partitionBy("_range", "_group").orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for m in measures:
        totals |= {
            f"running_{m}": F.sum(m).over(running_window),
            f"all_{m}": F.sum(m).over(full_window),
        }
    with_totals = _repartition_by_range_id(partitioned).withColumns(totals)
    if _count_ranges(partitioned) > 1:
        offsets = F.broadcast(_compute_range_offsets(partitioned, measures))
        with_totals = with_totals.join(
            offsets, ["_range", "_group"], "left"
        ).withColumns(
            {
                name: F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0))
                for name in totals
            }
        )
    return with_totals.select(*rows.columns, *totals)


def _compute_range_offsets(
    partitioned: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """For groups spanning several ranges, compute the `_carry` to add to each range's totals.

    Only a range's first and last groups can cross a boundary, so the result has at most two rows
    per shuffle partition.
    """
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = F.struct(
        *(F.sum(m).over(preceding_window).alias(f"running_{m}") for m in measures),
        *((F.sum(m).over(full_window) - F.col(m)).alias(f"all_{m}") for m in measures),
    )
    return (
        partitioned.groupBy("_range", "_group")
        .agg(*(F.sum(m).alias(m) for m in measures))
        .withColumns({"_carry": offsets, "_ranges": F.count("*").over(full_window)})
        .filter(F.col("_ranges") > 1)
        .select("_range", "_group", "_carry")
    )


def number_rows(
    rows: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based row number per group. `order_by` must be unique within each group."""
    numbered = running_totals(
        rows.withColumn("_row", F.lit(1)), order_by, ["_row"], within
    )
    return numbered.select(F.col("running__row").alias(output_col), *rows.columns)


def count_peers(
    rows: DataFrame, value_col: str, within: Sequence[str], *, spread: Sequence[str]
) -> DataFrame:
    """Add the number of rows in the group with a lower value, with a higher value, and in total.

    The columns are `n_lower`, `n_higher` and `n_peers`. Ties are aggregated before sorting, so any
    number of rows may share a value. The `spread` columns distinguish tied rows for salting.
    """
    keyed = rows.withColumn("_tie", F.struct(*within, value_col))
    value_counts = (
        keyed.groupBy("_tie").agg(F.count("*").alias("n")).select("*", "_tie.*")
    )
    peer_counts = running_totals(value_counts, [value_col], ["n"], within).select(
        "_tie",
        (F.col("running_n") - F.col("n")).alias("n_lower"),
        (F.col("all_n") - F.col("running_n")).alias("n_higher"),
        F.col("all_n").alias("n_peers"),
    )
    return lookup(keyed, peer_counts, ["_tie"], "inner", spread=spread).drop("_tie")


def with_previous_row(
    rows: DataFrame, columns: Sequence[str], order_by: Order, within: Sequence[str]
) -> DataFrame:
    """Add the preceding row's `columns` as the struct `previous`, null on each group's first row.

    `order_by` must be ascending and unique within each group.
    """
    partitioned = _range_partition(rows, order_by, within)
    values = F.struct(*columns)
    # Only a range's first group can start in an earlier range: at most one broadcast row per range.
    boundary_values = (
        partitioned.groupBy("_range", "_group")
        .agg(F.max_by(values, F.struct(*order_by)).alias("_carry"))
        .withColumn(
            "_carry",
            F.lag("_carry").over(Window.partitionBy("_group").orderBy("_range")),
        )
        .filter(F.col("_carry").isNotNull())
    )
    range_window = Window.partitionBy(*within, "_range").orderBy(*order_by)
    return (
        _repartition_by_range_id(partitioned)
        .withColumn("previous", F.lag(values).over(range_window))
        .join(F.broadcast(boundary_values), ["_range", "_group"], "left")
        .select(*rows.columns, F.coalesce("previous", "_carry").alias("previous"))
    )
