"""Text scoring with a byte-level context-tree model and a unigram word baseline.

Both models normalize a text to its words, ASCII-lowercased and each followed by one space, plus an
end-of-text marker. Both are fitted on all input texts, and their counts remain distributed tables.

The trees are split below their second level. Each subtree holds the contexts that end in the same
two bytes, so its size is bounded by the alphabet, and shards of subtrees are weighted independently.
Only the top levels (`crown`), at most 255 x 256 nodes for any corpus, are collected to the driver
and shipped to every task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm import context_tree
from tallyhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    null_to_empty,
    segment_sums,
)
from tallyhouse.llm.block_lookup import (
    LookupFunction,
    TaskLimits,
    LookupTable,
    iter_blocks,
    map_with_lookups,
)
from tallyhouse.llm.context_tree import MAX_DEPTH, MixtureTerms, NodeCounts
from tallyhouse.llm.words import END, hash_spans, tokenize_texts
from tallyhouse.sources.scratch import materialize

DEPTH = 4

_SUBTREE_DEPTH = 2
_BITS = range(8)
_NODE_SUMS = ("zeros", "ones", "log_children")
_NODE_SCHEMA = "bit bigint, key bigint, zeros double, ones double, log_children double"
_SCORE_SCHEMA = """n_tokens bigint, n_known bigint, base_score double,
             score double, n_bytes bigint, bits_per_byte double"""


@dataclass(frozen=True)
class LanguageModel:
    """The fitted model returned by `fit_language_model`."""

    depth: int
    grams: DataFrame
    """The count (`n`) of each packed context and next byte (`key`)."""
    n_grams: int
    crown: list[list[MixtureTerms]]
    tokens: DataFrame
    """The count (`n`) of each token (`key`), including the end-of-text marker."""
    n_distinct_tokens: int
    n_tokens: int


def fit_language_model(
    docs: DataFrame, depth: int = DEPTH, limits: TaskLimits = TaskLimits()
) -> LanguageModel:
    """Fit the model on the full `text` of every row, with contexts of up to `depth` bytes.

    Null text is treated as empty, and duplicate rows count separately. With empty input, the model
    predicts 0 and 1 with equal probability for every bit.

    On prose, each extra byte of depth roughly triples the number of distinct grams. A task holds a
    whole subtree of up to 256 ** (depth - 1) grams, so increase the depth only for a moderately
    sized corpus.
    """
    if not _SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {_SUBTREE_DEPTH} and {MAX_DEPTH}")

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(
            batches, partial(_grams_and_tokens, depth=depth), limits
        ):
            grams, tokens = block.counts
            for columns in (
                [grams["key"], pa.nulls(len(grams), pa.binary()), grams["n"]],
                [
                    pa.nulls(len(tokens), pa.int64()),
                    tokens["key"].cast(pa.binary()),
                    tokens["n"],
                ],
            ):
                yield from pa.table(columns, ["gram", "token", "n"]).to_batches(1 << 16)

    partial_counts = _select_texts(docs).mapInArrow(
        count_per_block, "gram bigint, token binary, n bigint"
    )
    # Counts are already aggregated per block, so a partial aggregation before the shuffle wouldn't help.
    grouped = partial_counts.repartition("gram", "token").groupBy("gram", "token")
    counts = materialize(grouped.agg(F.sum("n").alias("n")))
    n_grams, n_distinct, n_tokens = counts.agg(
        F.count("gram"),
        F.count("token"),
        F.sum(F.when(F.col("token").isNotNull(), F.col("n"))),
    ).first()
    grams, tokens = (
        counts.select(F.col(k).alias("key"), "n").dropna() for k in ("gram", "token")
    )
    top_levels = _fit_top_levels(
        grams, depth, limits.shards(docs.sparkSession, n_grams)
    )
    return LanguageModel(
        depth, grams, n_grams, top_levels, tokens, n_distinct, n_tokens or 0
    )


def score_texts(
    model: LanguageModel, docs: DataFrame, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Score the full `text` of every row without updating the model.

    In addition to `doc_id`, the result contains:

    - `score` (the text's log10 probability under the context-tree model), `n_bytes` (its length
      after normalization), and the code length in `bits_per_byte`;
    - `n_tokens` (words plus the end-of-text marker), `n_known` (in-vocabulary tokens), and
      `base_score` (the unigram log10 probability, with add-one smoothing and a single bucket for
      all out-of-vocabulary words).

    Null or empty text is scored as just the end-of-text marker. Every row is returned, including
    those with null or duplicate ids. Other columns are ignored.
    """
    spark, depth = docs.sparkSession, model.depth
    log_total = math.log10(model.n_tokens + model.n_distinct_tokens + 1)

    def compute_scores(rows: pa.Table, lookup_results: list[pa.ListArray]) -> pa.Table:
        (log_p, byte_offsets), (counts, token_offsets) = (
            (result.values.to_numpy(), result.offsets.to_numpy().astype(np.int64))
            for result in lookup_results
        )
        score = segment_sums(log_p, byte_offsets)
        n_bytes = np.diff(byte_offsets)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": np.diff(token_offsets),
                "n_known": segment_sums(counts > 0, token_offsets),
                "base_score": segment_sums(
                    np.log10(counts + 1) - log_total, token_offsets
                ),
                "score": score,
                "n_bytes": n_bytes,
                "bits_per_byte": -score * math.log2(10) / n_bytes,
            }
        )

    make_predictor = partial(_make_probability_lookup, depth=depth, crown=model.crown)
    tables = [
        LookupTable(
            model.grams,
            limits.shards(spark, model.n_grams),
            _hash_subtrees,
            make_predictor,
        ),
        LookupTable(
            model.tokens,
            limits.shards(spark, model.n_distinct_tokens),
            _hash_tokens,
            _make_count_lookup,
        ),
    ]
    texts = _select_texts(docs, F.col("doc_id").alias("doc_id"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_SCORE_SCHEMA)])
    extract_keys = partial(_grams_and_tokens, depth=depth)
    return map_with_lookups(texts, extract_keys, tables, compute_scores, schema, limits)


def _select_texts(docs: DataFrame, *extra_columns) -> DataFrame:
    return docs.select(*extra_columns, null_to_empty("text").alias("text"))


def _grams_and_tokens(texts: pa.Array, depth: int) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's grams and tokens. Initial contexts are left-padded with end-of-text markers."""
    data, token_offsets, text_offsets = tokenize_texts(texts)
    byte_offsets = token_offsets[text_offsets]
    padding = bytes([END] * MAX_DEPTH)
    padded = padding + data.tobytes() + bytes(8)
    grams = np.ndarray(len(data), "<i8", padded, strides=1).copy()
    for offset in range(MAX_DEPTH):
        gram_idx = byte_offsets[:-1][np.diff(byte_offsets) > offset] + offset
        padding_mask = (1 << 8 * (MAX_DEPTH - offset)) - 1
        grams[gram_idx] = (
            grams[gram_idx] & ~padding_mask
            | int.from_bytes(padding, "little") & padding_mask
        )
    grams &= context_tree.node_mask(depth, len(_BITS))
    return to_list_array(grams, byte_offsets), to_list_array(
        to_binary_array(data, token_offsets), text_offsets
    )


def _build_subtrees(
    shard: pa.Table, depth: int, bit: int, min_depth: int
) -> list[NodeCounts]:
    leaves = context_tree.count_leaves(
        shard["key"].to_numpy(), shard["n"].to_numpy(), depth, bit
    )
    return context_tree.aggregate_ancestors(leaves, bit, min_depth)


def _fit_top_levels(
    grams: DataFrame, depth: int, n_shards: int
) -> list[list[MixtureTerms]]:
    """Weight the subtrees in each shard, then aggregate their contributions into the top levels."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        tables = []
        for bit in _BITS:
            _, keys, *sums = _build_subtrees(shard, depth, bit, _SUBTREE_DEPTH - 1)[-1]
            columns = [np.full(len(keys), bit), keys, *sums]
            tables.append(pa.table(columns, ["bit", "key", *_NODE_SUMS]))
        return pa.concat_tables(tables)

    subtree_key = F.col("key").bitwiseAND(context_tree.context_mask(_SUBTREE_DEPTH))
    shards = grams.withColumn(
        "shard", F.pmod(F.xxhash64(subtree_key), F.lit(n_shards)).cast("int")
    )
    node_totals = (
        shards.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _NODE_SCHEMA)
        .groupBy("bit", "key")
        .agg(*(F.sum(name).alias(name) for name in _NODE_SUMS))
        .toArrow()
        .sort_by("key")
    )
    top_levels = []
    for bit in _BITS:
        bit_totals = node_totals.filter(pc.field("bit") == bit)
        nodes = NodeCounts(
            _SUBTREE_DEPTH - 1,
            *(bit_totals[name].to_numpy() for name in ("key", *_NODE_SUMS)),
        )
        top_levels.append(
            [
                context_tree.compute_mixture_terms(n, bit)
                for n in context_tree.aggregate_ancestors(nodes, bit, 0)
            ]
        )
    return top_levels


def _make_probability_lookup(
    shard: pa.Table | None, depth: int, crown: list[list[MixtureTerms]]
) -> LookupFunction:
    trees = []
    for bit in _BITS:
        levels = _build_subtrees(shard, depth, bit, _SUBTREE_DEPTH) if shard else []
        trees.append(
            [
                *(context_tree.compute_mixture_terms(nodes, bit) for nodes in levels),
                *crown[bit],
            ]
        )
    return lambda grams: context_tree.log10_probabilities(grams.to_numpy(), trees)


def _make_count_lookup(shard: pa.Table | None) -> LookupFunction:
    if not shard:
        return lambda tokens: np.zeros(len(tokens), np.int64)
    vocabulary = shard["key"].cast(pa.large_binary())
    counts = shard["n"].combine_chunks()
    return (
        lambda tokens: counts.take(pc.index_in(tokens, vocabulary))
        .fill_null(0)
        .to_numpy()
    )


def _hash_subtrees(grams: pa.Array) -> np.ndarray:
    stops = 8 * np.arange(len(grams)) + MAX_DEPTH
    return hash_spans(
        grams.to_numpy().astype("<i8").view(np.uint8), stops - _SUBTREE_DEPTH, stops
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(tokens)
    return hash_spans(data, offsets[:-1], offsets[1:])
