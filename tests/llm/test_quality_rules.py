"""Tests for text statistics and robust (MCD) estimates against reference implementations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import drop_outliers, evaluate_documents
from tallyhouse.llm.robust_covariance import chi_square_quantile, robust_estimates
from tallyhouse.llm.text_statistics import text_statistics
from tests.llm.brute_force import compute_text_stats
from tests.llm.support import (
    make_documents_df,
    junk,
    make_document_rows,
    prose,
    read_rows,
)


def test_text_statistics_and_base_rules_match_reference(spark, corpus_dir):
    expected = Counter()
    for row in read_rows(corpus_dir):
        counts = compute_text_stats(row["text"])
        base_failed = (
            counts["n_words"] < 20
            or 100 * counts["n_repeat_words"] > 30 * counts["n_words"]
        )
        expected[(row["doc_id"], *counts.values(), base_failed)] += 1
    actual = queries.quality_outliers(spark, corpus_dir).collect()
    assert Counter(row[:7] for row in actual) == expected
    assert not any(row.kept for row in actual if row.base_failed)
    assert all(row.kept != row.base_failed for row in actual if row.distance is None)

    predictions = {row.doc_id: row.kept for row in actual if not row.base_failed}
    labels = [
        label
        for label in read_rows(corpus_dir, "labels")
        if label["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.97 * len(labels)


def test_counts_overlapping_repeated_ngrams_without_python_udf(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "ab"], k=rng.randrange(60))) for _ in range(300)
    ]
    stats_df = spark.createDataFrame(pa.table({"text": texts})).select(
        text_statistics("text")
    )
    expected = [compute_text_stats(text)["n_repeat_words"] for text in texts]
    assert [counts.n_repeat_words for [counts] in stats_df.collect()] == expected
    assert "Python" not in stats_df._jdf.queryExecution().executedPlan().toString()


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841459)
    assert chi_square_quantile(1 - 1e-6, 2) == pytest.approx(-2 * np.log(1e-6))


def fit_reference_mcd(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    center = np.median(points, axis=0)
    covariance = np.eye(3)
    for _ in range(50):
        distances = (
            (points - center) @ np.linalg.pinv(covariance) * (points - center)
        ).sum(axis=1)
        inliers = points[np.argsort(distances)[: len(points) * 3 // 4]]
        center = inliers.mean(axis=0)
        covariance = np.cov(inliers.T, bias=True)
    return center, covariance


def test_estimates_are_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    true_cov = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 4]])
    inliers = rng.multivariate_normal([5, 0, -3], true_cov, 6000)
    groups = {
        "pure": inliers,
        "mixed": np.vstack([inliers[:2400], [[9, -4, 0]] * 600]),
        "few": inliers[:49],
    }
    rows = [
        {"group": name, "x": x}
        for name, points in groups.items()
        for x in points.tolist()
    ]
    estimates_df = robust_estimates(
        spark.createDataFrame(pa.Table.from_pylist(rows)), [1e-3] * 3
    )
    estimates = {
        row.group: (
            np.array(row.center),
            np.linalg.pinv(np.reshape(row.precision, (3, 3))),
        )
        for row in estimates_df.collect()
    }
    assert estimates.keys() == {"pure", "mixed"}
    assert estimates["pure"][1] == pytest.approx(true_cov, rel=0.1, abs=0.1)
    (center, covariance), (ref_center, ref_cov) = estimates["mixed"], fit_reference_mcd(
        groups["mixed"]
    )
    assert center == pytest.approx(ref_center, abs=0.02)
    assert covariance / covariance.trace() == pytest.approx(
        ref_cov / ref_cov.trace(), abs=0.01
    )


def test_outliers_are_detected_per_group(spark, as_if_large):
    def make_uppercase_prose(seed: int) -> str:
        return prose(seed).upper()

    cases = [
        *((prose(seed), "en", "plain", True) for seed in range(300)),
        *((make_uppercase_prose(seed), "en", None, True) for seed in range(60)),
        (make_uppercase_prose(300), "en", "plain", False),
        (prose(300), "en", None, False),
        *[(junk(4), "en", "plain", False)] * 400,
        *((prose(301), lang, "rare", True) for lang in ("en", None)),
        *((junk(302), lang, "rare", False) for lang in ("en", None)),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": lang, "source": source}
        for doc_id, (text, lang, source, _) in enumerate(cases)
    ]
    actual = sorted(
        evaluate_documents(make_documents_df(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert [row.kept for row in actual] == [case[-1] for case in cases]


def test_drop_outliers_preserves_valid_rows_including_duplicates(spark):
    rows = make_document_rows([prose(1), None, "too short", junk(3)])
    rows += [rows[0], rows[0] | {"doc_id": None}, rows[3] | {"doc_id": 0}]
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_outliers(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(filtered_df.collect()) == Counter(
        row for row in docs_df.collect() if row.text == prose(1)
    )
