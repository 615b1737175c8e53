"""Exact k-nearest-neighbour search on binary codes using multi-index hashing (Norouzi et al., 2012).

Codes are split into m segments, each with its own hash table. Step t probes segment t mod m at
radius t div m. Any code not found by step t differs in more than t bits, so a query terminates
once its k-th verified distance is at most t.

Rows and queries are both partitioned into blocks of bounded size, and every query block is cogrouped
with every row block. Neither side is broadcast. Row blocks are searched in rounds (waves) of
increasing size, and a query's current k-th distance becomes its search radius (the `reach` column)
for the next round. In most blocks, a query therefore stops at a small radius with no matches,
instead of finding and shuffling k rows per block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    find_run_offsets,
    slice_by_size,
)
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import top_k_per_key
from tallyhouse.sources.scratch import materialize

_NARROWEST_SEGMENT, _WIDEST_SEGMENT = 4, 16
_PROBES_PER_BATCH = 1 << 20
_MIN_ROWS_PER_CORE = 200
_ROUND_GROWTH_FACTOR = 4


def sign_code(vector: Column | str) -> Column:
    """Quantize a vector to a binary code with one bit per component: 1 if it is positive.

    Null and NaN components map to 0. A null or empty vector returns null.
    """
    signs = F.transform(
        vector, lambda x: F.when(F.nanvl(x, F.lit(0.0)) > 0, "1").otherwise("0")
    )
    bit_string = F.nullif(F.array_join(signs, ""), F.lit(""))
    octets = F.regexp_extract_all(bit_string, F.lit(".{1,8}"), 0)
    hex_bytes = F.transform(
        octets, lambda bits: F.lpad(F.conv(F.rpad(bits, 8, "0"), 2, 16), 2, "0")
    )
    return F.unhex(F.array_join(hex_bytes, ""))


def nearest_codes(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    block_rows: int = 1 << 20,
    block_queries: int = 1 << 18,
) -> DataFrame:
    """Find the k nearest rows for each query by Hamming distance.

    Returns `query_id`, `rank` (1-based), `neighbour_id` and `distance`.

    Both inputs need a bigint `id` and a binary `code`; other columns are ignored. Ties are broken by
    lowest id. A query that is also in `rows` matches itself, and duplicate rows count separately.
    Shorter codes are zero-padded. Rows with a null id or code are never matched. A query gets fewer
    than k results if there are too few rows; if its code is null, or there are no rows, it gets one
    result with null values. The block sizes bound per-task memory and don't affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    columns = (F.col("id").cast("bigint"), "code")
    # Among rows with the same code, only the k lowest ids can appear in any query's top k.
    index_rows = materialize(
        top_k_per_key(rows.select(*columns).dropna(), ["code"], ["id"], k, "copy")
    )
    query_rows = materialize(
        queries.select(*columns, F.monotonically_increasing_id()).toDF(
            "query_id", "code", "row"
        )
    )
    query_codes = query_rows.select("code").dropna().distinct()

    (n_rows, row_bytes), (n_queries, query_bytes) = _count_and_max_length(
        index_rows
    ), _count_and_max_length(query_rows)
    n_bytes = max(row_bytes, query_bytes, 1)
    cores = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_CORE
    )
    n_row_blocks = max(1, cores, math.ceil(n_rows / block_rows))
    n_query_blocks = max(1, math.ceil(n_queries / block_queries))

    blocked_rows = index_rows.select("id", "code", _assign_block(n_row_blocks))
    bounded_queries = query_codes.withColumn("reach", F.lit(None).cast("int"))
    top_k = None
    for wave in _search_rounds(n_row_blocks, max(1, math.ceil(cores / n_query_blocks))):
        if top_k is not None:
            top_k = materialize(top_k)
            kth_distances = top_k.filter(F.col("rank") == k).select(
                "code", F.col("distance").alias("reach")
            )
            bounded_queries = query_codes.join(kth_distances, "code", "left")
        matches = _search_wave(
            blocked_rows, wave, bounded_queries, n_query_blocks, k, n_bytes
        )
        candidates = (
            matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        )
        top_k = top_k_per_key(
            candidates, ["code"], ["distance", "neighbour_id"], k, "rank"
        )
    results = lookup(query_rows, top_k, ["code"], spread=["row"])
    return results.select("query_id", "rank", "neighbour_id", "distance")


def _search_rounds(n_blocks: int, initial_size: int) -> Iterator[range]:
    block_ids = range(min(initial_size, n_blocks))
    while block_ids:
        yield block_ids
        block_ids = range(
            block_ids.stop, min(_ROUND_GROWTH_FACTOR * block_ids.stop, n_blocks)
        )


def _search_wave(
    blocked_rows: DataFrame,
    wave: range,
    bounded_queries: DataFrame,
    n_query_blocks: int,
    k: int,
    n_bytes: int,
) -> DataFrame:
    """For each row block in `wave`, find the k nearest rows within each query's search radius."""

    def search_block(block: pa.Table, queries: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        max_distance = queries["reach"].fill_null(8 * n_bytes).to_numpy()
        index = MultiIndex(_as_matrix(block["code"], n_bytes))
        distances, positions = index.nearest(
            _as_matrix(queries["code"], n_bytes), k, max_distance
        )
        within_radius = distances <= max_distance[:, None]
        return pa.table(
            {
                "code": queries["code"].take(np.nonzero(within_radius)[0]),
                "neighbour_id": block["id"].take(positions[within_radius]),
                "distance": distances[within_radius].astype(np.int32),
            }
        )

    def group_by_block_pair(
        df: DataFrame, row_block_col: str, query_block_col: str
    ) -> GroupedData:
        # Codes are small but expensive to search, so block pairs must not be coalesced by size.
        with_pair_id = df.withColumn(
            "pair", F.col(query_block_col) * len(wave) + F.col(row_block_col)
        )
        return with_pair_id.repartitionById(len(wave) * n_query_blocks, "pair").groupBy(
            "pair"
        )

    wave_rows = blocked_rows.filter(F.col("own").between(wave[0], wave[-1]))
    left = wave_rows.withColumn("own", F.col("own") - wave[0]).select(
        "*", _replicate_to_blocks(n_query_blocks)
    )
    right = bounded_queries.select(
        "*", _assign_block(n_query_blocks), _replicate_to_blocks(len(wave))
    )
    cogrouped = group_by_block_pair(left, "own", "other").cogroup(
        group_by_block_pair(right, "other", "own")
    )
    return cogrouped.applyInArrow(
        search_block, "code binary, neighbour_id bigint, distance int"
    )


class MultiIndex:
    """An index of binary codes (one row of bytes each) with a direct-address table per segment.

    Segment width is roughly log2 of the number of codes, so each bucket holds about one code.
    """

    def __init__(self, codes: np.ndarray):
        n_bits = 8 * codes.shape[1]
        width = np.clip(len(codes).bit_length(), _NARROWEST_SEGMENT, _WIDEST_SEGMENT)
        self._bits = np.array_split(np.arange(n_bits), math.ceil(n_bits / width))
        self._codes = self._segments(codes)
        self._rows = [np.argsort(segment, kind="stable") for segment in self._codes.T]
        self._buckets = [
            lengths_to_offsets(np.bincount(segment, minlength=1 << len(bits)))
            for segment, bits in zip(self._codes.T, self._bits)
        ]

    def nearest(
        self, queries: np.ndarray, k: int, max_distance: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's nearest neighbours, nearest first.

        The search is limited to each query's `max_distance`. Unfilled slots have a distance above it.
        """
        max_distance = np.full(
            len(queries),
            8 * queries.shape[1] if max_distance is None else max_distance,
            np.int64,
        )
        (n_rows, m), queries = self._codes.shape, self._segments(queries)
        # Encode results as distance * n_rows + row index, so a single sort key orders by both.
        top_k = np.repeat((max_distance[:, None] + 1) * n_rows, min(k, n_rows), axis=1)
        active = np.arange(len(queries) if n_rows else 0)
        step = 0
        while len(active):
            for query_idx, row_idx in self._candidates(
                queries, active, *divmod(step, m)
            ):
                segment_distances = np.bitwise_count(
                    queries[query_idx] ^ self._codes[row_idx]
                ).astype(np.int64)
                sort_keys = segment_distances.sum(axis=1) * n_rows + row_idx
                is_first_hit = (segment_distances * m + np.arange(m)).min(
                    axis=1
                ) == step
                improves_top_k = is_first_hit & (sort_keys < top_k[query_idx, -1])
                _merge_top_k(
                    top_k, query_idx[improves_top_k], sort_keys[improves_top_k]
                )
            search_radius = np.minimum(
                top_k[active, -1] // n_rows, max_distance[active]
            )
            active = active[search_radius > step]
            step += 1
        return np.divmod(top_k, max(n_rows, 1))

    def _segments(self, codes: np.ndarray) -> np.ndarray:
        segments = np.zeros((len(codes), len(self._bits)), np.uint16)
        for segment, bits in zip(segments.T, self._bits):
            for bit in bits.tolist():
                segment[:] = segment << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return segments

    def _candidates(
        self, queries: np.ndarray, active: np.ndarray, radius: int, segment: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of active queries and rows whose segment differs in exactly `radius` bits."""
        buckets = self._buckets[segment]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(buckets) - 1)) == radius
        )
        for query_batch in slice_by_size(
            np.full(len(active), len(flip_masks)), _PROBES_PER_BATCH
        ):
            probes = (queries[active[query_batch], segment, None] ^ flip_masks).ravel()
            query_idx = active[query_batch].repeat(len(flip_masks))
            starts = buckets[probes]
            sizes = buckets[probes + 1] - buckets[probes]
            for probe_batch in slice_by_size(sizes, _PROBES_PER_BATCH):
                row_idx = self._rows[segment][
                    concat_ranges(starts[probe_batch], sizes[probe_batch])
                ]
                yield query_idx[probe_batch].repeat(sizes[probe_batch]), row_idx


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, values: np.ndarray) -> None:
    """Merge values into each query's sorted row of `top_k` in place, keeping the k smallest."""
    updated_queries = np.unique(query_idx)
    k = top_k.shape[1]
    query_idx = np.append(query_idx, updated_queries.repeat(k))
    values = np.append(values, top_k[updated_queries])
    order = np.lexsort((values, query_idx))
    group_starts = find_run_offsets(query_idx[order])[:-1]
    top_k[updated_queries] = values[order][group_starts[:, None] + np.arange(k)]


def _as_matrix(codes: pa.ChunkedArray, n_bytes: int) -> np.ndarray:
    data, offsets = to_byte_buffer(codes.combine_chunks())
    padded = np.zeros((len(codes), n_bytes), np.uint8)
    padded[np.arange(n_bytes) < np.diff(offsets)[:, None]] = data
    return padded


def _count_and_max_length(codes: DataFrame) -> tuple[int, int]:
    count, max_length = codes.agg(
        F.count("code"), F.max(F.octet_length("code"))
    ).first()
    return count, max_length or 0


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("code"), F.lit(n_blocks)).cast("int").alias("own")


def _replicate_to_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
