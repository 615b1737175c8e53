"""Tests for rendezvous hashing and for reading and writing shard files."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    moved_records,
    read_shards,
    assign_shard,
    write_shards,
)
from tests.llm.support import make_documents_df, make_edge_case_documents, read_rows
from tests.support import settings


def group_slots_by_shard(rows) -> list[list[int]]:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return [sorted(slots) for slots in slots_by_shard.values()]


def test_documents_are_stored_once_in_contiguous_slots(spark, corpus_dir):
    actual = queries.rendezvous_shards(spark, corpus_dir).collect()
    texts = [
        (row["doc_id"], (row["text"] or "").encode()) for row in read_rows(corpus_dir)
    ]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in texts
    )
    assert Counter(row[:4] for row in actual) == expected
    assert all(
        slots == list(range(len(slots))) for slots in group_slots_by_shard(actual)
    )
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in actual
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(dict(texts))


def test_assigns_shard_with_highest_weighted_score(spark):
    weights = {shard: 1 + shard / 7 for shard in range(3, 60, 2)}

    def get_expected_shard(key: int) -> int:
        key_hash = xxh64_intdigest(str(key).encode(), 42)
        seed = xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)

        def score_shard(shard: int) -> float:
            bits = xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
            return math.log((bits + 0.5) / 2**52) / weights[shard]

        return max(weights, key=score_shard)

    actual = spark.range(1000).select("id", assign_shard("id", weights)).collect()
    assert dict(actual) == {key: get_expected_shard(key) for key in range(1000)}


def test_shard_sizes_are_proportional_to_weights(spark):
    counts_df = (
        spark.range(40_000)
        .groupBy(assign_shard("id", {3: 1, 7: 2, 11: 5, 12: 0}))
        .count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {3: 5000, 7: 10_000, 11: 25_000}, rel=0.05
    )


def test_resharding_moves_records_only_to_or_from_changed_shard(spark):
    keys_df = spark.range(22_000)
    weights = dict.fromkeys(range(10), 1.0)

    def count_moves(new_shards, shard_col: str) -> dict:
        return dict(
            moved_records(keys_df, "id", 10, new_shards)
            .groupBy(shard_col)
            .count()
            .collect()
        )

    assert count_moves(11, "new_shard") == pytest.approx({10: 2000}, rel=0.1)
    assert count_moves(weights | {4: 0}, "old_shard") == pytest.approx(
        {4: 2200}, rel=0.1
    )
    assert count_moves(weights | {4: 2}, "new_shard") == pytest.approx(
        {4: 1800}, rel=0.1
    )


def test_shard_assignment_is_independent_of_key_type(spark):
    is_mismatch = assign_shard("id", 40) != assign_shard(
        F.col("id").cast("smallint"), 40
    )
    assert spark.range(500).filter(is_mismatch).isEmpty()


@pytest.mark.parametrize("shards", [0, {}, {1: 0}, {1: 1, 2: -1}, {1: float("nan")}])
def test_rejects_invalid_weights(shards):
    with pytest.raises(ValueError):
        assign_shard("id", shards)


def test_slots_do_not_depend_on_partitions_or_files(spark, as_if_large, tmp_path):
    write_shards(spark.range(300, numPartitions=1), "id", 2, f"{tmp_path}/a")
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        write_shards(spark.range(300).repartition(5), "id", 2, f"{tmp_path}/b")
    rows_a, rows_b = (
        sorted(read_shards(spark, f"{tmp_path}/{name}").collect()) for name in "ab"
    )
    assert rows_a == rows_b


def test_hot_key_is_written_by_multiple_tasks(spark, as_if_large, tmp_path):
    write_shards(spark.range(2000).select(F.lit(7).alias("id")), "id", 3, str(tmp_path))
    assert len(list(Path(tmp_path, "records").glob("shard=*/*.parquet"))) > 2
    assert group_slots_by_shard(read_shards(spark, str(tmp_path)).collect()) == [
        list(range(2000))
    ]


def test_round_trip_preserves_data_columns(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    write_shards(docs_df, "doc_id", 3, str(tmp_path))
    stored_df = read_shards(spark, str(tmp_path))
    assert Counter(stored_df.drop("shard", "slot").collect()) == Counter(
        docs_df.drop("shard", "slot").collect()
    )
