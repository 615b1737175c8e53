"""Score documents by the fraction of their text that is in high-quality lines.

A conditional random field (CRF) labels each line good or bad from its own features and those of its
neighbours. Labels exist only per document, so training lines inherit their document's label. A
single-document sequence has no label changes, and the CRF would learn that they never occur. Each
training sequence therefore concatenates two documents, to include good lines next to bad ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    map_text_batches,
    segment_sums,
)
from tallyhouse.llm.chain_crf import ChainCrf, fit_chain_crf
from tallyhouse.llm.line_features import FEATURE_NAMES, extract_line_features
from tallyhouse.operators.ranking import first_per_key

MIN_SCORE = 0.3

# Bounds memory use: a slice of one-word lines needs about 1 KB per line.
_SLICE_BYTES = 1 << 20


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 250
) -> ChainCrf:
    """Fit a CRF on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality`: 1 good, 0 bad).

    The model has fewer than 50 weights, so it is fit on a bounded sample collected to the driver:
    features for the `max_documents` labelled ids with the lowest hashes, excluding documents with
    more than `max_lines` lines. Null ids, invalid labels and ids with conflicting labels are
    dropped, and documents are deduplicated by id. With no training data, every text that contains
    a word scores 0.5.
    """
    valid = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    consistent = (
        valid.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    id_hash = F.xxhash64("doc_id").alias("turn")
    sample = consistent.orderBy(id_hash, "doc_id").limit(max_documents)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def featurize(texts: pa.Array) -> pa.Array:
        features, _, text_offsets = extract_line_features(texts)
        n_lines = np.diff(text_offsets)
        keep = n_lines <= max_lines
        offsets = lengths_to_offsets(n_lines * keep * len(FEATURE_NAMES))
        return to_list_array(
            features[keep.repeat(n_lines)].astype(np.float32).ravel(), offsets
        )

    features_col = map_text_batches(
        "text", lambda: featurize, "array<float>", _SLICE_BYTES
    )
    deduped = first_per_key(labelled, ["doc_id"], [F.xxhash64("text")])
    table = (
        deduped.select(id_hash, "label", features_col.alias("features"))
        .toArrow()
        .sort_by("turn")
    )

    doc_features = table["features"].combine_chunks()
    n_lines = doc_features.value_lengths().to_numpy() // len(FEATURE_NAMES)
    features = (
        doc_features.flatten().to_numpy().astype(float).reshape(-1, len(FEATURE_NAMES))
    )
    pair_offsets = np.append(lengths_to_offsets(n_lines)[::2], len(features))
    return fit_chain_crf(
        features, table["label"].to_numpy().repeat(n_lines), pair_offsets
    )


def line_quality(model: ChainCrf, text: Column | str) -> Column:
    """Return an array of each line's probability of being good, skipping lines with no words."""

    def score_lines(texts: pa.Array) -> pa.Array:
        features, _, offsets = extract_line_features(texts)
        return to_list_array(model.marginals(features, offsets), offsets)

    return map_text_batches(text, lambda: score_lines, "array<double>", _SLICE_BYTES)


def quality_score(model: ChainCrf, text: Column | str) -> Column:
    """Return the mean of `line_quality` over the whole text, weighted by line length.

    Each text is scored independently. Null texts and texts with no words score 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, lengths, offsets = extract_line_features(texts)
        weighted_sums = segment_sums(
            model.marginals(features, offsets) * lengths, offsets
        )
        return pa.array(
            (weighted_sums / segment_sums(lengths, offsets).clip(1)).clip(0, 1)
        )

    return map_text_batches(text, lambda: score_batch, "double", _SLICE_BYTES)


def drop_low_quality(
    model: ChainCrf, docs: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose `text` scores at least `min_score`, preserving all columns and duplicates."""
    return docs.filter(quality_score(model, "text") >= min_score)
