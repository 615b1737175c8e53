"""Detect and remove near-duplicate documents using SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import map_text_batches, concat_ranges
from tallyhouse.llm.popcount_grid import near_duplicate_edges
from tallyhouse.llm.words import hash_spans, tokenize_texts
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash: the bits set in the XXH64 of over half of the text's shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. A shingle is a word n-gram joined
    by spaces, and every occurrence counts. A text shorter than `shingle_words` is a single shingle.
    A text that is null or has no words gets 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_text_batches(
        text,
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Texts that are null or have no words thus share a group.
    Every row is returned, including duplicates and rows with null ids; a group with only null ids
    has a null `component_id`. Columns other than `doc_id` and `text` are ignored.
    """
    rows = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance).drop("text_hash")
    )
    component_ids = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labelled = lookup(rows, component_ids, ["group"], "inner", spread=["row"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by content
    hash, and exact duplicates are reduced to one row.
    """
    min_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias(
        "first"
    )
    groups = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(min_key)
    )
    # JSON-encoded ids make the join null-safe. Plain join keys let it reuse the window's shuffle.
    id_json = F.to_json(F.array("doc_id")).alias("id")
    join_keys = ["id", "text_hash"]
    canonical_keys = groups.select("first.*").select(id_json, "text_hash")

    keyed = docs.select(F.struct("*").alias("doc"), id_json, _text_hash())
    tiebreaker = F.xxhash64(F.col("doc").dropFields("text").cast("string"))
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(tiebreaker))
    deduplicated = keyed.withColumn("copy", row_number).filter(F.col("copy") == 1)
    return deduplicated.join(canonical_keys, join_keys).select("doc.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Set each row's `group` to the smallest fingerprint in its connected component."""
    rows = materialize(
        docs.select(
            "doc_id",
            _text_hash(),
            fingerprint("text", shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    roots = connected_components(near_duplicate_edges(rows, max_distance)).toDF(
        "fingerprint", "root"
    )
    joined = lookup(rows, roots, ["fingerprint"], spread=["row"])
    return joined.select(
        *rows.columns, F.coalesce("root", "fingerprint").alias("group")
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, token_offsets, text_offsets = tokenize_texts(texts)
    n_words = np.diff(text_offsets) - 1
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(text_offsets[:-1], n_shingles)
    hashes = hash_spans(
        data,
        token_offsets[starts],
        token_offsets[starts + np.repeat(widths, n_shingles)] - 1,
    )

    # Counting byte values takes 8 passes, whereas counting individual bits would take 64.
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for values in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
