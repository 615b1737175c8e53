"""Test multi-index hashing against a brute-force Hamming distance search."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import hamming_search, queries
from tallyhouse.llm.hamming_search import MultiIndex, nearest_codes
from tallyhouse.sources.scratch import materialize
from tests.llm.support import run_reference_sql, write_corpus

NULL_ROW = (None, None, None)


def make_codes_df(spark, rows):
    schema_with_conflicts = "id long, code binary, rank string, own string"
    return spark.createDataFrame(
        [(*row, "x", "y") for row in rows], schema_with_conflicts
    )


def expected_neighbours(rows, query_rows, k: int) -> Counter:
    def to_int(code: bytes) -> int:
        return int.from_bytes(code, "little")

    expected = Counter()
    valid_rows = [row for row in rows if None not in row]
    for query_id, query_code in query_rows:
        candidates = [] if query_code is None else valid_rows
        candidates = sorted(
            ((to_int(query_code) ^ to_int(code)).bit_count(), row_id)
            for row_id, code in candidates
        )
        top_k = [
            (rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(candidates[:k], start=1)
        ]
        expected.update((query_id, *result) for result in top_k or [NULL_ROW])
    return expected


@pytest.fixture
def odd_embeddings(tmp_path) -> str:
    vectors = [
        None,
        [],
        [1.0],
        [float("nan"), None, 2.0],
        [0.0, -0.0, -1.0],
        [1.0] * 70,
        [1.0],
    ]
    rows = [{"vec_id": 50 * i, "embedding": vector} for i, vector in enumerate(vectors)]
    return write_corpus(tmp_path, [], embeddings=[*rows, rows[2], {"embedding": [1.0]}])


@pytest.mark.parametrize("folder", ["small_dir", "odd_embeddings", "empty_corpus"])
def test_query_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = [
        tuple(row.values())
        for row in run_reference_sql(queries.hamming_neighbours, folder)
    ]
    assert Counter(queries.hamming_neighbours(spark, folder).collect()) == Counter(
        expected
    )


def test_block_search_handles_duplicates_ties_and_edge_cases(spark, as_if_large):
    rng = random.Random(1)
    duplicate_code = rng.randbytes(5)
    rows = [
        (i, duplicate_code if i % 3 == 0 else rng.randbytes(rng.randint(4, 5)))
        for i in range(600)
    ]
    rows += [rows[1], (None, duplicate_code), (700, None), (701, b"")]
    query_rows = [*rows[::20], *rows[-4:], (-1, rng.randbytes(9))]
    result_df = nearest_codes(
        make_codes_df(spark, rows),
        make_codes_df(spark, query_rows),
        7,
        block_rows=100,
        block_queries=9,
    )
    assert Counter(result_df.collect()) == expected_neighbours(rows, query_rows, 7)


def test_later_blocks_prune_candidates_outside_top_k(spark, monkeypatch):
    rng = random.Random(3)
    original_search_wave = hamming_search._search_wave
    row_counts = []
    rows = [(i, rng.randbytes(8)) for i in range(800)]

    def search_wave_spy(*args):
        candidates_df = materialize(original_search_wave(*args))
        row_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(hamming_search, "_search_wave", search_wave_spy)
    result_df = nearest_codes(
        make_codes_df(spark, rows), make_codes_df(spark, rows[::50]), 5, block_rows=50
    )
    assert Counter(result_df.collect()) == expected_neighbours(rows, rows[::50], 5)
    first_four_blocks_rows, last_twelve_blocks_rows = row_counts
    assert last_twelve_blocks_rows / 12 < first_four_blocks_rows / 4 / 2


def test_search_radius_is_an_inclusive_upper_bound():
    codes = np.random.default_rng(4).integers(0, 256, (300, 3), dtype=np.uint8)
    query_codes = ~codes[:25]
    radii = np.arange(25) % 9
    exact_distances = np.sort(
        np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    )[:, :6]
    distances, _ = MultiIndex(codes).nearest(query_codes, 6, radii)
    assert np.array_equal(distances, np.minimum(exact_distances, radii[:, None] + 1))


@pytest.mark.parametrize("rows", [[], [(1, b"\xff\xff"), (2, b"\x00\x01")]])
def test_handles_fewer_than_k_rows(spark, rows):
    query_rows = [(9, b"\x00\x00")]
    result_df = nearest_codes(
        make_codes_df(spark, rows), make_codes_df(spark, query_rows), 5, block_rows=1
    )
    assert Counter(result_df.collect()) == expected_neighbours(rows, query_rows, 5)


@pytest.mark.parametrize("n_rows", [1, 20, 70, 300])
def test_finds_bitwise_complement_with_uneven_segments(n_rows):
    codes = np.random.default_rng(n_rows).integers(0, 256, (n_rows, 4), dtype=np.uint8)
    distances, _ = MultiIndex(codes).nearest(~codes[:1], n_rows)
    assert distances[0].tolist() == sorted(
        np.bitwise_count(codes ^ ~codes[0]).sum(axis=1)
    )


def test_finds_near_neighbours_after_verifying_few_candidates(monkeypatch):
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**16, (40_000, 4), dtype=np.uint16)
    codes[1:3] = codes[0] ^ np.array([[1, 1, 1, 1], [3, 3, 1, 2]], np.uint16)
    codes = codes.view(np.uint8)
    index, candidate_counts = MultiIndex(codes), []
    original_candidates = index._candidates

    def candidates_spy(*args):
        for query_indices, row_indices in original_candidates(*args):
            candidate_counts.append(len(row_indices))
            yield query_indices, row_indices

    monkeypatch.setattr(index, "_candidates", candidates_spy)
    distances, positions = index.nearest(codes[:1], 3)
    assert (distances.tolist(), positions.tolist()) == ([[0, 4, 6]], [[0, 1, 2]])
    assert len(candidate_counts) == 7 and sum(candidate_counts) < 100
