"""Pack documents into fixed-length training sequences using best-fit bin packing with conflicts.

A sequence should not teach a model to copy or be dominated by one source. Each bin therefore holds
at most one piece per duplicate cluster and, by default, at most one piece per source.

Pieces are sorted by source and cluster, then assigned round-robin to packing groups ("lanes") of
bounded size. This spreads each source evenly across groups, however large it is, and duplicates
rarely share a group. Groups are packed independently, at the cost of a few partly filled bins each.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import null_to_empty
from tallyhouse.llm.tokenizing import token_count, token_ids
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import number_rows
from tallyhouse.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_PACKING_GROUP = 4096

# Conflicting with half of a packing group makes a piece as hard to place as one that fills a bin.
_CONFLICT_WEIGHT = 2


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    *,
    per_source: int = 1,
) -> DataFrame:
    """Pack documents (`doc_id`, `text`, `source`) by token count, including one EOS token each.

    Identical texts form one cluster, and null text is treated as empty. See `pack` for the output
    schema; call it directly to use broader clusters, such as those from `near_duplicate_groups`.
    """
    n_tokens = (token_count("text", tokenizer_path) + 1).alias("n_tokens")
    items = docs.select("doc_id", n_tokens, "source", _exact_duplicate_cluster_id())
    return pack(items, capacity, per_source=per_source)


def pack_token_ids(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    *,
    per_source: int = 1,
) -> DataFrame:
    """Pack documents as in `pack_documents` and return the token sequences.

    The result has one row per bin: `bin_id`, its unpadded `ids`, and an ordered list of `pieces`
    (`doc_id`, `first_token`, `n_tokens`) from which attention masks can be derived. Every document
    ends with `eos_id`, so null or empty text yields only that token. Duplicate rows and null ids
    are packed normally, and empty input produces no bins. Other columns are ignored.

    Texts are tokenized once, and the packing step uses only their lengths.
    """
    ids = F.array_append(token_ids("text", tokenizer_path), eos_id).alias("ids")
    unique_id = F.struct(
        F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row")
    )
    encoded = materialize(
        docs.select(
            unique_id.alias("doc_id"), ids, "source", _exact_duplicate_cluster_id()
        )
    )
    placements = pack(
        encoded.withColumn("n_tokens", F.size("ids")), capacity, per_source=per_source
    )
    placements = placements.select("doc_id.row", "first_token", "bin_id", "offset")

    def slice_piece(start: Column) -> Column:
        sliced_ids = F.slice("ids", start + 1, capacity)
        return F.struct(
            start.cast("bigint").alias("first_token"), sliced_ids.alias("ids")
        )

    starts = F.sequence(F.lit(0), F.size("ids") - 1, F.lit(capacity))
    pieces = encoded.select("doc_id.*", F.inline(F.transform(starts, slice_piece)))
    metadata = F.struct(
        F.col("id").alias("doc_id"), "first_token", F.size("ids").alias("n_tokens")
    )
    # collect_list is bounded here: each bin holds at most one sequence.
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "ids", metadata.alias("piece")))
    )
    bins = lookup(pieces, placements, ["row", "first_token"], "inner").groupBy("bin_id")
    return bins.agg(sorted_pieces.alias("held")).select(
        "bin_id",
        F.flatten("held.ids").alias("ids"),
        F.col("held.piece").alias("pieces"),
    )


def pack(
    items: DataFrame,
    capacity: int,
    lane_pieces: int = PIECES_PER_PACKING_GROUP,
    *,
    per_source: int = 1,
) -> DataFrame:
    """Assign rows with `doc_id`, `n_tokens`, `source` and `cluster` to bins of `capacity` tokens.

    Only documents longer than `capacity` are split, into full bins plus a remainder. The result has
    one row per piece: `doc_id`, `source`, `cluster`, its `first_token` in the document, `n_tokens`,
    `bin_id`, and its `offset` in the bin. Bin ids are unique but not consecutive.

    A bin holds at most `per_source` pieces from one source. Increase this if a source has more
    pieces than the number of bins the tokens require, since it would force underfilled bins.

    A null source or cluster never conflicts. Null or negative lengths are treated as 0, and those
    pieces are still placed, as are duplicate rows and null ids. Ties are broken by row values, so
    the result is independent of partitioning. Other columns are ignored, and empty input produces
    no pieces.
    """
    if min(capacity, lane_pieces, per_source) < 1:
        raise ValueError("capacity, lane_pieces and per_source must be positive")
    per_source = min(per_source, lane_pieces)
    zero = F.lit(0).cast("bigint")
    length = F.greatest(F.col("n_tokens").cast("bigint"), zero)
    starts = F.sequence(
        zero, F.greatest(length - 1, zero), F.lit(capacity).cast("bigint")
    )
    first_token = F.explode(starts).alias("first_token")
    split = items.select("doc_id", "source", "cluster", first_token, "n_tokens")
    split = split.withColumn(
        "n_tokens", F.least(length - F.col("first_token"), F.lit(capacity))
    )
    pieces = materialize(split.withColumn("row", F.monotonically_increasing_id()))

    sort_keys = ["source", "cluster", "doc_id", "first_token", "n_tokens", "row"]
    n_groups = max(1, math.ceil(pieces.count() / lane_pieces))
    assigned = number_rows(pieces, sort_keys, "number").withColumn(
        "lane", F.col("number") % n_groups
    )
    schema = pieces.select(
        *split.columns, zero.alias("bin_id"), zero.alias("offset")
    ).schema

    def pack_group(group: pa.Table) -> pa.Table:
        group = _sort_by_length_and_conflicts(group, capacity)
        lengths = group["n_tokens"].to_pylist()
        sources = _first_bit_masks(group["source"], per_source)
        clusters = _first_bit_masks(group["cluster"], 1)
        first_pieces, offsets = best_fit(
            lengths, sources, clusters, capacity, per_source
        )
        packed = group.append_column("bin_id", group["number"].take(first_pieces))
        return packed.append_column("offset", [offsets]).select(schema.names)

    return assigned.groupBy("lane").applyInArrow(pack_group, schema.toNullable())


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
    per_source: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, in order, to the fullest bin with enough space and no conflict.

    Each bin's bitmasks have one bit per cluster and `per_source` bits per source, set from the
    lowest up. `sources` and `clusters` hold each piece's lowest bit, or 0 if it has none.

    Return, for each piece, the index of the first piece in its bin and its own offset in that bin.
    """
    first_pieces, offsets = np.empty((2, len(lengths)), np.int64)
    sorted_bins: list[tuple[int, int, int, int]] = []
    for piece, (length, source, cluster) in enumerate(zip(lengths, sources, clusters)):
        source_limit_bit = source << (per_source - 1)
        for bin_index in range(bisect_left(sorted_bins, (length,)), len(sorted_bins)):
            free_space, first_piece, source_mask, cluster_mask = sorted_bins[bin_index]
            if not (source_mask & source_limit_bit or cluster_mask & cluster):
                del sorted_bins[bin_index]
                break
        else:
            free_space = capacity
            first_piece = piece
            source_mask = 0
            cluster_mask = 0
        first_pieces[piece], offsets[piece] = first_piece, capacity - free_space
        # The addition carries through the source's set bits into its lowest unset bit.
        source_mask |= source_mask + source
        insort(
            sorted_bins,
            (free_space - length, first_piece, source_mask, cluster_mask | cluster),
        )
    return first_pieces, offsets


def _exact_duplicate_cluster_id() -> Column:
    return F.xxhash64(null_to_empty("text")).alias("cluster")


def _sort_by_length_and_conflicts(group: pa.Table, capacity: int) -> pa.Table:
    """Sort pieces by length and conflict count, hardest first (Fernandes Muritiba et al., 2010).

    Sorting by length alone puts the short pieces of a large source last. By then every bin with
    free space already contains that source, so each piece would open a new bin.
    """
    difficulty = group["n_tokens"].to_numpy() / capacity
    for column in ("source", "cluster"):
        codes = _codes(group[column])
        n_conflicts = np.where(codes < 0, 0, np.bincount(codes + 1)[codes + 1] - 1)
        difficulty += _CONFLICT_WEIGHT * n_conflicts / len(group)
    return group.take(np.lexsort((group["number"].to_numpy(), -difficulty)))


def _codes(values: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, using -1 for null."""
    return values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()


def _first_bit_masks(values: pa.ChunkedArray, bits_per_value: int) -> list[int]:
    return [
        0 if code < 0 else 1 << (code * bits_per_value)
        for code in _codes(values).tolist()
    ]
