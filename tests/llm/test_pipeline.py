"""End-to-end pipeline tests on a corpus seeded with low-quality and duplicate documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import load_documents
from tallyhouse.sources.scratch import materialize
from tests.llm.support import junk, make_document_rows, prose, write_corpus

CLEAN_DOC_IDS = range(200)


def without_stops(seed: int) -> str:
    """Return lowercase prose without periods; only a classifier trained on such text rejects it."""
    return prose(seed).replace(".", "").lower()


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    long_text = prose(0, 4000)
    texts = [
        *(prose(seed) if seed else long_text for seed in CLEAN_DOC_IDS),
        *(prose(5), prose(5), f"{long_text} Postscript."),
        *map(without_stops, range(203, 230)),
        *map(junk, range(230, 250)),
        *(None, "", "Too short."),
    ]
    labels = [{"doc_id": n, "quality": int(n < 203)} for n in range(250)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), make_document_rows(texts), labels
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, planted):
    docs_df = original_df = load_documents(spark, planted)
    for (_, stage), n_remaining in zip(corpus_pipeline.STAGES, [230, 203, 200]):
        docs_df = materialize(stage(spark, docs_df, planted))
        assert docs_df.dtypes == original_df.dtypes
        assert sorted(docs_df.collect()) == sorted(original_df.collect())[:n_remaining]


def test_packs_only_clean_documents(spark, planted):
    chunks = corpus_pipeline.run(spark, planted).filter("first_token = 0").collect()
    assert sorted(chunk.doc_id for chunk in chunks) == list(CLEAN_DOC_IDS)


def test_handles_unlabeled_edge_case_rows(spark, odd_corpus):
    chunks = corpus_pipeline.run(spark, odd_corpus).filter("first_token = 0").collect()
    assert Counter(chunk.doc_id for chunk in chunks) == Counter(
        [-(2**63), 16, 17, 18, None]
    )


def test_empty_corpus_produces_no_chunks(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
