"""Tests for best-fit bin packing with conflicts, checked against a linear scan of all bins."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import BYTE_TOKENIZER, load_documents
from tallyhouse.llm.packing import best_fit, pack, pack_token_ids
from tallyhouse.llm.tokenizing import tokenizer_file
from tests.llm.support import read_rows


def make_items_df(spark, rows):
    schema = "doc_id long, n_tokens int, source string, cluster long, lane string, number string"
    return spark.createDataFrame([(*row, "x", "y") for row in rows], schema)


def validate_bins(chunks, capacity: int) -> list[list]:
    """Check that no bin overflows, has a gap, or repeats a source or a cluster."""
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.n_tokens)):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        *offsets, total_tokens = 0, *accumulate(chunk.n_tokens for chunk in bin_chunks)
        assert [
            chunk.offset for chunk in bin_chunks
        ] == offsets and total_tokens <= capacity
        for column in ("source", "cluster"):
            values = [
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            ]
            assert len(values) == len(set(values))
    return list(bins.values())


def test_every_token_is_packed_exactly_once(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    expected = Counter()
    for row in read_rows(corpus_dir):
        n = len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids) + 1
        expected.update(
            (row["doc_id"], start, min(2048, n - start)) for start in range(0, n, 2048)
        )
    chunks = queries.packed_sequences(spark, corpus_dir).collect()
    assert Counter((c.doc_id, c.first_token, c.n_tokens) for c in chunks) == expected
    validate_bins(chunks, 2048)


def test_sequences_contain_token_ids_of_each_chunk_exactly_once(spark, corpus_dir):
    path = tokenizer_file(BYTE_TOKENIZER)
    end_id = 7
    capacity = 128
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for row in read_rows(corpus_dir):
        ids = (
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            end_id,
        )
        starts = range(0, len(ids), capacity)
        expected.update(
            (row["doc_id"], start, ids[start : start + capacity]) for start in starts
        )

    actual = Counter()
    for sequence in pack_token_ids(
        load_documents(spark, corpus_dir), path, end_id, capacity
    ).collect():
        bounds = [0, *accumulate(chunk.n_tokens for chunk in sequence.pieces)]
        assert bounds[-1] == len(sequence.ids) <= capacity
        for chunk, start, stop in zip(sequence.pieces, bounds, bounds[1:]):
            actual[
                chunk.doc_id, chunk.first_token, tuple(sequence.ids[start:stop])
            ] += 1
    assert actual == expected


def test_sequences_match_packing_plan(spark, small_dir):
    bins = validate_bins(queries.packed_sequences(spark, small_dir).collect(), 2048)
    sequences_df = pack_token_ids(
        load_documents(spark, small_dir), tokenizer_file(BYTE_TOKENIZER), 0
    )
    assert {
        row.bin_id: [*map(tuple, row.pieces)] for row in sequences_df.collect()
    } == {
        chunks[0].bin_id: [(c.doc_id, c.first_token, c.n_tokens) for c in chunks]
        for chunks in bins
    }


def test_best_fit_selects_tightest_conflict_free_bin():
    rng = random.Random(1)
    chunks = [
        (rng.randint(0, 60), rng.randrange(5), rng.randrange(5, 12)) for _ in range(500)
    ]
    remaining = {}
    bin_keys = defaultdict(set)
    expected = []
    for i, (length, *keys) in enumerate(chunks):
        eligible = [
            b
            for b in remaining
            if remaining[b] >= length and bin_keys[b].isdisjoint(keys)
        ]
        best_bin = min(eligible, key=remaining.get, default=i)
        expected.append((best_bin, 100 - remaining.setdefault(best_bin, 100)))
        remaining[best_bin] -= length
        bin_keys[best_bin].update(keys)
    lengths, sources, clusters = zip(*chunks)
    actual = best_fit(
        lengths, [1 << s for s in sources], [1 << c for c in clusters], 100
    )
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize("allowed", [2, 3])
def test_best_fit_respects_per_source_limit(allowed):
    rng = random.Random(allowed)
    chunks = [
        (rng.randint(0, 25), rng.randrange(3), rng.randrange(3, 40)) for _ in range(500)
    ]
    remaining = {}
    counts = defaultdict(Counter)
    expected = []
    for i, (length, source, cluster) in enumerate(chunks):
        eligible = [
            b
            for b in remaining
            if counts[b][source] < allowed and not counts[b][cluster]
        ]
        best_bin = min(
            (b for b in eligible if remaining[b] >= length),
            key=remaining.get,
            default=i,
        )
        expected.append((best_bin, 100 - remaining.setdefault(best_bin, 100)))
        remaining[best_bin] -= length
        counts[best_bin].update([source, cluster])
    lengths, sources, clusters = zip(*chunks)
    bitmasks = [1 << (allowed * s) for s in sources], [1 << c for c in clusters]
    assert list(zip(*best_fit(lengths, *bitmasks, 100, allowed))) == expected


def test_single_source_corpus_fills_bins_up_to_per_source_limit(spark):
    items_df = make_items_df(spark, [(n, 10, "only", n) for n in range(100)])
    for source_limit, n_bins in [(4, 25), (10**12, 10)]:
        chunks = pack(items_df, 100, per_source=source_limit).collect()
        assert len({chunk.bin_id for chunk in chunks}) == n_bins


def test_partitioned_packing_is_dense_and_deterministic_under_skew(spark, as_if_large):
    rng = random.Random(2)

    def sample_key(hot_key):
        return hot_key if rng.random() < 1 / 3 else rng.randrange(1, 10**6)

    rows = [
        (n, rng.randint(1, 100), str(sample_key(0)), sample_key(0)) for n in range(3000)
    ]
    items_df = make_items_df(spark, rows)
    chunks = pack(items_df, 100, lane_pieces=500).collect()
    assert len(validate_bins(chunks, 100)) < 1.05 * sum(row[1] for row in rows) / 100
    assert sorted(
        pack(items_df.repartition(7), 100, lane_pieces=500).collect()
    ) == sorted(chunks)


def test_duplicates_conflict_but_null_keys_do_not(spark):
    null_key_rows = [(1, 3, None, None), (2, None, None, None), (None, -5, None, None)]
    chunks_df = pack(
        make_items_df(spark, [*null_key_rows, *[(3, 2, None, 7)] * 2, (4, 20, "a", 8)]),
        10,
    )
    bins = validate_bins(chunks_df.collect(), 10)
    lengths = [
        [chunk.n_tokens for chunk in bin_chunks if chunk.n_tokens]
        for bin_chunks in bins
    ]
    assert sorted(lengths) == [[2], [2, 3], [10], [10]]
    assert sum(map(len, bins)) == 7
