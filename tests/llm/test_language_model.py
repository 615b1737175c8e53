"""Test sharded context-tree weighting against a single-tree reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import context_tree, queries
from tallyhouse.llm.block_lookup import TaskLimits
from tallyhouse.llm.language_model import fit_language_model, score_texts
from tests.llm.brute_force import ContextTree, split_lowercase_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    make_document_rows,
    prose,
    read_rows,
)

TINY_LIMITS = TaskLimits(block_bytes=600, block_keys=500, shard_keys=60)


def test_token_counts_and_unigram_baseline_match_reference(spark, corpus_dir):
    rows = [
        (
            row_id := row["doc_id"],
            row_id is not None and zlib.crc32(b"%d" % row_id) % 7 == 2,
            row["text"],
        )
        for row in read_rows(corpus_dir)
    ]
    training_texts = [text for _, held_out, text in rows if not held_out]
    unigram_counts = Counter(
        token for text in training_texts for token in [*split_lowercase_words(text), ""]
    )
    total_tokens = unigram_counts.total()
    expected = []
    for doc_id, held_out, text in rows:
        token_counts = [
            unigram_counts[token] for token in [*split_lowercase_words(text), ""]
        ]
        score = sum(
            math.log10((c + 1) / (total_tokens + len(unigram_counts) + 1))
            for c in token_counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(token_counts),
                np.count_nonzero(token_counts),
                total_tokens,
                score,
            )
        )

    def sort_key(row):
        return str(row[0]), row[2], row[5]

    actual = sorted(
        queries.context_tree_scores(spark, corpus_dir).collect(), key=sort_key
    )
    assert [row[:6] for row in actual] == [
        pytest.approx(row) for row in sorted(expected, key=sort_key)
    ]
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in actual)


@pytest.mark.parametrize(
    "depth, limits", [(4, TINY_LIMITS), (2, TaskLimits()), (6, TaskLimits())]
)
def test_scores_match_reference_implementation(spark, as_if_large, depth, limits):
    training_texts = [
        *EDGE_CASE_TEXTS[::2],
        *EDGE_CASE_TEXTS[:4],
        *(prose(seed, 80) for seed in range(6)),
    ]
    texts = [*EDGE_CASE_TEXTS, prose(0, 80), prose(99, 80)]
    model = fit_language_model(
        make_documents_df(spark, make_document_rows(training_texts)), depth, limits
    )
    actual = sorted(
        score_texts(
            model, make_documents_df(spark, make_document_rows(texts)), limits
        ).collect()
    )
    reference_tree = ContextTree(training_texts, depth)
    assert [row.score for row in actual] == pytest.approx(
        [*map(reference_tree.score, texts)], rel=1e-9
    )
    assert actual[3].n_bytes == len("one \n")
    assert actual[3].bits_per_byte == pytest.approx(
        -actual[3].score / math.log10(2) / 5
    )


def test_next_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    ngrams = (rng.integers(97, 100, (500, 7)) << 8 * np.arange(7)).sum(axis=1)
    ngrams, counts = np.unique(ngrams, return_counts=True)
    trees = []
    for bit in range(8):
        levels = context_tree.aggregate_ancestors(
            context_tree.count_leaves(ngrams, counts, 6, bit), bit, 0
        )
        trees.append(
            [context_tree.compute_mixture_terms(nodes, bit) for nodes in levels]
        )
    for context in (b"bcabca", b"zzabca", b"zzzzca", b"zzzzzz"):
        continuations = np.arange(256) << 48 | int.from_bytes(context, "little")
        assert (
            10 ** context_tree.log10_probabilities(continuations, trees)
        ).sum() == pytest.approx(1)


def test_unseen_prose_has_fewer_bits_per_byte_than_junk_and_noise(spark):
    model = fit_language_model(
        make_documents_df(spark, make_document_rows(map(prose, range(100))))
    )
    noise = "".join(random.Random(1).sample(prose(100), 900))
    documents_df = make_documents_df(
        spark, make_document_rows([prose(100), junk(100), noise])
    )
    prose_bpb, *corrupted_bpb = (
        row.bits_per_byte for row in sorted(score_texts(model, documents_df).collect())
    )
    assert prose_bpb < 2.5 and min(corrupted_bpb) > 2 * prose_bpb


def test_untrained_model_scores_eight_bits_per_byte(spark):
    model = fit_language_model(make_documents_df(spark, []))
    [row] = score_texts(
        model, make_documents_df(spark, make_document_rows(["some words"]))
    ).collect()
    assert (row.n_known, row.base_score, row.bits_per_byte) == (0, 0, pytest.approx(8))
