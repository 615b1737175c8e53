"""Tests for the chain CRF against brute-force enumeration, and the classifier on held-out data."""

import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import chain_crf, queries
from tallyhouse.llm.chain_crf import fit_chain_crf, forward_backward
from tallyhouse.llm.line_features import extract_line_features
from tallyhouse.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    line_quality,
    quality_score,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    make_document_rows,
    prose,
    read_rows,
    write_corpus,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    texts = [junk(seed) if seed % 5 == 0 else prose(seed) for seed in range(400)]
    labels = [(n, int(n % 5 > 0)) for n in range(400)] + [
        (1, 0),
        (2, 1),
        (3, None),
        (None, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return fit_quality_model(
        make_documents_df(spark, make_document_rows(texts) * 2),
        labels,
        max_documents=300,
    )


@pytest.mark.parametrize("stretch", [1, 2, 3, 5, 512])
def test_forward_backward_matches_brute_force(monkeypatch, stretch):
    monkeypatch.setattr(chain_crf, "_STRETCH", stretch)
    emissions = np.random.default_rng(1).normal(0, 2, 12)
    bounds = [0, 0, 1, 7, 7, 12]
    switch_cost = 1.3
    marginals = []
    expected_switches = 0
    log_partition = 0
    for start, stop in pairwise(sorted(set(bounds))):
        label_sequences = np.array(list(product([0, 1], repeat=stop - start)))
        n_switches = np.count_nonzero(np.diff(label_sequences), axis=1)
        weights = np.exp(
            label_sequences @ emissions[start:stop] - switch_cost * n_switches
        )
        marginals += list(weights @ label_sequences / weights.sum())
        expected_switches += weights @ n_switches / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(emissions, switch_cost, np.array(bounds))
    assert [*actual.marginals, *actual[1:]] == pytest.approx(
        [*marginals, expected_switches, log_partition]
    )


def test_single_emission_propagates_to_both_ends_of_long_chain():
    emissions, switch_cost = np.zeros(200_000), 12.0
    emissions[70_000] = 3.0
    decay = np.tanh(switch_cost / 2) ** np.abs(np.arange(len(emissions)) - 70_000)
    actual = forward_backward(emissions, switch_cost, np.array([0, len(emissions)]))
    assert np.allclose(2 * actual.marginals - 1, np.tanh(3.0 / 2) * decay, rtol=1e-8)


def test_crf_learns_label_from_next_item_feature():
    features = np.random.default_rng(2).choice([-1.0, 1.0], (600, 1))
    labels = np.roll(features[:, 0] > 0, -1).astype(float)
    bounds = np.array([0, 600])
    marginals = fit_chain_crf(features, labels, bounds).marginals(features, bounds)
    assert np.array_equal(marginals[:-1] > 0.5, labels[:-1])


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS[1:], prose(1), prose(1), "w", "w"]
    batched = extract_line_features(pa.array(texts))
    per_text = [extract_line_features(pa.array([text])) for text in texts]
    assert np.array_equal(
        batched.features, np.vstack([lines.features for lines in per_text])
    )
    assert np.diff(batched.text_bounds).tolist() == [
        len(lines.lengths) for lines in per_text
    ]


def test_every_document_gets_a_score(spark, corpus_dir):
    actual = queries.line_quality_scores(spark, corpus_dir).collect()
    doc_ids = [row["doc_id"] for row in read_rows(corpus_dir)]
    assert Counter(row[:2] for row in actual) == Counter(
        (n, is_held_out(n)) for n in doc_ids
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    baseline = {
        row.doc_id: row
        for row in queries.line_quality_scores(spark, medium_dir).collect()
    }
    labels = read_rows(medium_dir, "labels")
    held_out = [label for label in labels if is_held_out(label["doc_id"])]
    for quality in (0, 1):
        predictions = [
            baseline[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    masked_rows = [
        row | {"lang": "xx", "source": None} for row in read_rows(medium_dir)
    ]
    rescored = queries.line_quality_scores(
        spark, write_corpus(tmp_path, masked_rows, labels)
    ).collect()
    assert [row.score for row in rescored] == pytest.approx(
        [baseline[row.doc_id].score for row in rescored]
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    good_text = prose(1001, 300)
    bad_text = junk(1000, 60)
    docs_df = make_documents_df(
        spark, make_document_rows([f"{good_text}\n\n{bad_text}\n"])
    )
    line_scores, score = docs_df.select(
        line_quality(model, "text"), quality_score(model, "text")
    ).first()
    n_good = len(good_text.splitlines())
    n_bad = len(bad_text.splitlines())
    assert [probability > 0.5 for probability in line_scores] == [True] * n_good + [
        False
    ] * n_bad
    lengths = [
        len(line.replace(" ", "")) for line in f"{good_text}\n{bad_text}".splitlines()
    ]
    assert score == pytest.approx(np.average(line_scores, weights=lengths))


def test_drops_low_quality_and_empty_texts_and_preserves_other_rows(spark, model):
    good_texts = [prose(1001), prose(1002, 30_000)]
    rows = make_document_rows(
        [*good_texts, None, "", " \n", *map(junk, range(1000, 1004))]
    )
    docs_df = make_documents_df(spark, [*rows, rows[0], rows[0] | {"doc_id": None}])
    expected = Counter(row for row in docs_df.collect() if row.text in good_texts)
    assert Counter(drop_low_quality(model, docs_df).collect()) == expected
