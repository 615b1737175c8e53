"""Tests for SimHash fingerprints, the grid join and clustering against an all-pairs reference."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.popcount_grid import (
    choose_groups_per_grid,
    popcount_embedding,
    near_duplicate_edges,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_documents,
    prose,
    read_rows,
)
from tests.support import settings


def group_rows(rows: list[dict]) -> list[list[tuple[int, dict]]]:
    fingerprints = [brute_force.simhash(row["text"]) for row in rows]
    component_ids = brute_force.connected_components(
        fingerprints, brute_force.within_hamming_distance(3)
    )
    groups = defaultdict(list)
    for fingerprint, row in zip(fingerprints, rows):
        groups[component_ids[fingerprint]].append((fingerprint, row))
    return list(groups.values())


def lowest_id(group) -> int | None:
    return min(
        (row["doc_id"] for _, row in group if row["doc_id"] is not None), default=None
    )


def make_fingerprints_df(spark, fingerprints):
    signed = pa.array(fingerprints, pa.uint64()).view(pa.int64())
    return spark.createDataFrame(pa.table({"fingerprint": signed}))


def flip_random_bits(
    rng: random.Random, value: int, n_bits: int, positions=range(64)
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir):
    expected = Counter(
        (row["doc_id"], f"{fingerprint:016x}", lowest_id(group))
        for group in group_rows(read_rows(corpus_dir))
        for fingerprint, row in group
    )
    assert Counter(queries.simhash_groups(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize(
    "distance, options",
    [
        (3, {}),
        (3, {"block_rows": 16}),
        (3, {"groups_per_grid": choose_groups_per_grid(30 * 10**9, 3, 2)}),
        (0, {}),
        (5, {"segment_bits": 8, "groups_per_grid": 1, "block_rows": 100}),
    ],
)
def test_edges_yield_same_components_as_brute_force(
    spark, as_if_large, distance, options
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1]
    for value in [*values, *(rng.getrandbits(64) for _ in range(80))]:
        for _ in range(6):
            values.append(
                value := flip_random_bits(
                    rng, value, rng.randint(distance, distance + 1)
                )
            )
    cluster_center = rng.getrandbits(64)
    values += [
        flip_random_bits(rng, cluster_center, 6, range(0, 64, 3)) for _ in range(300)
    ]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = near_duplicate_edges(
            make_fingerprints_df(spark, [*values, None]), distance, **options
        ).collect()
    edge_set = {frozenset((node % 2**64, root % 2**64)) for node, root in edges}
    components = brute_force.connected_components(
        values, lambda a, b: frozenset((a, b)) in edge_set
    )
    assert components == brute_force.connected_components(
        values, brute_force.within_hamming_distance(distance)
    )


def test_groups_per_grid_increases_with_corpus_size():
    sizes = [0, 10**6, 3 * 10**9, 30 * 10**9]
    assert [choose_groups_per_grid(n, 3, 2) for n in sizes] == [3, 3, 4, 5]
    assert choose_groups_per_grid(10**6, 3, segment_bits=16) == 1


def test_equal_popcounts_do_not_cause_false_positives(spark):
    assert near_duplicate_edges(
        make_fingerprints_df(spark, [0b0101, 0b1010]), 3
    ).isEmpty()


@pytest.mark.parametrize("width", [2, 32])
def test_embedding_hamming_distance_equals_popcount_manhattan_distance(spark, width):
    rng = random.Random(width)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    rows = (
        make_fingerprints_df(spark, values)
        .select("*", popcount_embedding("fingerprint", width))
        .collect()
    )

    def get_popcounts(value: int) -> list[int]:
        return [
            (value >> shift & 2**width - 1).bit_count() for shift in range(0, 64, width)
        ]

    for (a, embedding_a), (b, embedding_b) in zip(rows, rows[1:]):
        manhattan = sum(abs(x - y) for x, y in zip(get_popcounts(a), get_popcounts(b)))
        assert ((embedding_a ^ embedding_b) % 2**64).bit_count() == manhattan


def test_deduplication_keeps_one_original_row_per_group(spark, as_if_large):
    long_text = prose(9, 3000)
    near_duplicates = make_document_rows(f"{long_text} ending {i}" for i in range(40))[
        20:
    ]
    rows = [
        *make_edge_case_documents(),
        *near_duplicates,
        near_duplicates[0] | {"doc_id": None},
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    actual = deduped_df.collect()
    assert deduped_df.dtypes == docs_df.dtypes and set(actual) <= set(docs_df.collect())
    assert Counter(row.doc_id for row in actual) == Counter(
        map(lowest_id, group_rows(rows))
    )
    assert [row.doc_id for row in actual if long_text in (row.text or "")] == [20]


def test_deduplication_shuffles_text_once(spark, as_if_large, small_dir):
    deduped_df = drop_near_duplicates(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    plan_above_scan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("FileScan")[0]
    )
    assert plan_above_scan.count("Exchange") == 1 and "Partial" in plan_above_scan
