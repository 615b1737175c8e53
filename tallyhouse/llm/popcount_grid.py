"""Link 64-bit fingerprints within a small Hamming distance using a range join on popcounts.

Each fingerprint is embedded as a point with one axis per segment, holding that segment's popcount.
Flipping one bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

A single grid over all axes would give each cell tens of thousands of neighbours, so the axes are
split into groups. Points within distance d differ in at most d groups, and therefore share a cell
in the grid over the remaining groups. One grid is built for each choice of d excluded groups.
Within a cell, candidate pairs that pass the Manhattan bound are verified by exact Hamming distance.
There are no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import find_run_offsets
from tallyhouse.operators.components import contract_to_stars
from tallyhouse.operators.lookup import lookup
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

# Replicating a point to one more grid costs about as much as this many comparisons within a cell.
_COMPARISONS_PER_COPY = 100

# On coarser grids, texts with shared passages collide far more often than unrelated texts would.
_MIN_GROUPS = 3


def near_duplicate_edges(
    rows: DataFrame,
    max_distance: int,
    *,
    segment_bits: int = 2,
    groups_per_grid: int | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Return edges (`node`, `root`) between values of the bigint column `fingerprint`.

    The edges form the same connected components as all pairs within `max_distance`, but each cell
    emits at most one edge per point. Nulls and duplicates are ignored. The other arguments don't
    affect the components.

    Args:
        segment_bits: number of bits counted per axis. Narrower segments are more selective.
        groups_per_grid: higher values give more grids with smaller cells. At distance 3, three
            groups give 20 grids in which 1 in 6 million unrelated pairs shares a cell; five give
            56 grids and 1 in 300 million. Defaults to `choose_groups_per_grid` for the input.
        block_rows: cells with more points are split into blocks of about this size, and each pair
            of blocks is compared independently.
    """
    if segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError("segment_bits must divide 32")
    min_groups = 1 if groups_per_grid is None else groups_per_grid
    if max_distance < 0 or not 1 <= min_groups <= 64 // segment_bits - max_distance:
        raise ValueError(
            "There must be an axis for each of max_distance + groups_per_grid groups"
        )
    # Rows are exploded downstream, so AQE must not coalesce these small partitions.
    deduped = rows.select("fingerprint").dropna().distinct()
    deduped = deduped.repartition(
        shuffle_partitions(rows.sparkSession), F.xxhash64("fingerprint")
    )
    points = checkpoint(
        deduped.withColumn("point", popcount_embedding("fingerprint", segment_bits))
    )
    if groups_per_grid is None:
        groups_per_grid = choose_groups_per_grid(
            points.count(), max_distance, segment_bits
        )

    masks = F.array(
        *map(F.lit, _grid_masks(max_distance, segment_bits, groups_per_grid))
    )
    cells = points.withColumn("grid", F.explode(masks)).select(
        "fingerprint",
        F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid"))).alias("cell"),
    )
    tiles = (
        _split_skewed_cells(cells, block_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile, fingerprint, point in _rebatch_by_tile(batches):
            yield contract_to_stars(_near_pairs(tile, fingerprint, point, max_distance))

    return tiles.select(
        "tile", "fingerprint", popcount_embedding("fingerprint", segment_bits)
    ).mapInArrow(find_edges, "node bigint, root bigint")


def choose_groups_per_grid(n_points: int, max_distance: int, segment_bits: int) -> int:
    """Choose the group count that minimizes the estimated replication and comparison cost.

    With fixed grids, the number of comparisons would grow quadratically with corpus size.
    """
    n_axes = 64 // segment_bits
    axis_match_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def cost_per_point(groups: int) -> float:
        cell_size = n_points * axis_match_prob ** (
            n_axes * groups / (groups + max_distance)
        )
        return math.comb(groups + max_distance, groups) * (
            _COMPARISONS_PER_COPY + cell_size / 2
        )

    max_groups = n_axes - max_distance
    return min(range(min(_MIN_GROUPS, max_groups), max_groups + 1), key=cost_per_point)


def popcount_embedding(column: str, segment_bits: int) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount.

    With unary encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    axes = []
    for shift in range(0, 64, segment_bits):
        popcount = (
            f"bit_count(shiftrightunsigned({column}, {shift}) & {2**segment_bits - 1}L)"
        )
        axes.append(f"shiftleft(~shiftleft(-1L, {popcount}), {shift})")
    return F.expr(" | ".join(axes)).alias("point")


def _grid_masks(
    max_distance: int, segment_bits: int, groups_per_grid: int
) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the bits of a point that it uses."""
    n_groups = max_distance + groups_per_grid
    group_of_bit = np.arange(64) // segment_bits % n_groups
    return [
        np.packbits(np.isin(group_of_bit, groups), bitorder="little").view("<i8").item()
        for groups in combinations(range(n_groups), groups_per_grid)
    ]


def _split_skewed_cells(cells: DataFrame, block_rows: int) -> DataFrame:
    """Assign points to tiles of bounded size so that any two points in a cell share a tile."""
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    with_sizes = lookup(
        cells, sizes.filter(F.col("blocks") > 1), ["cell"], spread=["fingerprint"]
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block)
    pairs = F.transform(
        others, lambda b: F.xxhash64("cell", F.least(block, b), F.greatest(block, b))
    )
    paired = with_sizes.withColumn("pair", F.explode_outer(pairs))
    return paired.select(F.coalesce("pair", "cell").alias("tile"), "fingerprint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert batches sorted by tile into column arrays, splitting only at tile boundaries."""
    buffer = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = find_run_offsets(buffer[0])[-2]
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _near_pairs(
    tile: np.ndarray, fingerprint: np.ndarray, point: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find pairs within `max_distance` in each tile by comparing rows at increasing offsets."""

    def filter_by_distance(
        values: np.ndarray, rows: np.ndarray, step: int
    ) -> np.ndarray:
        differing_bits = (values[rows] ^ values[rows + step]).view(np.uint64)
        return rows[np.bitwise_count(differing_bits) <= max_distance]

    offsets = find_run_offsets(tile)
    rows = np.arange(len(tile))
    rows_after = np.repeat(offsets[1:], np.diff(offsets)) - rows - 1
    pairs = []
    for step in count(1):
        rows = rows[rows_after[rows] >= step]
        candidates = filter_by_distance(point, rows, step)
        verified = filter_by_distance(fingerprint, candidates, step)
        pairs.append(
            np.column_stack([fingerprint[verified], fingerprint[verified + step]])
        )
        if not len(rows):
            return np.concatenate(pairs)
