"""Tests for interrupted, repeated and incremental loads and merges."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.plans import loading, shards
from tallyhouse.plans.merging import BucketedTable
from tallyhouse.plans.sales import read_sales
from tallyhouse.schemas import LOADED_FILES, REJECTED_ROWS, SALES
from tests.support import make_feed_df, make_sales_df, format_rows


def test_resumed_load_ingests_each_file_exactly_once(spark, store):
    feed_df = make_feed_df(
        spark, {}, {"file_name": "b.csv"}, {"file_name": "c.csv", "qty": None}
    )
    loading.load_new_files(store, feed_df.filter("file_name = 'a.csv'"))
    loading.ingest_rows(store.draft(), feed_df.filter("file_name > 'a.csv'"))
    assert store.read(SALES).count() == 1

    for _ in range(2):
        loading.load_new_files(store, feed_df)
    snapshot = store.snapshot()
    loaded_files_df = snapshot.read(LOADED_FILES)
    assert snapshot.version == 2
    assert format_rows(
        loading.file_totals(snapshot, loaded_files_df, n_rejected=REJECTED_ROWS)
    ) == [
        "a.csv 1 1 0 10.0000",
        "b.csv 2 1 0 10.0000",
        "c.csv 2 0 1 0.0000",
    ]


def test_strict_load_stops_at_invalid_file_and_resumes_after_fix(spark, store):
    def build_feed(txn_id: int):
        file_b_rows = [{"file_name": "b.csv"}, {"file_name": "b.csv", "txn_id": txn_id}]
        return make_feed_df(
            spark, {"rep_id": 404}, *file_b_rows, {"file_name": "c.csv"}
        )

    log_df = loading.load_until_invalid_file(store, build_feed(txn_id=2))
    assert format_rows(log_df) == [
        "a.csv loaded None",
        "b.csv failed 4",
        "c.csv not_reached None",
    ]
    assert format_rows(store.read(SALES), "file_name") == ["a.csv"]

    assert (
        format_rows(
            loading.load_until_invalid_file(store, build_feed(txn_id=3)), "status"
        )
        == ["loaded"] * 3
    )
    assert format_rows(store.read(SALES), "file_name") == [
        "a.csv",
        "b.csv",
        "b.csv",
        "c.csv",
    ]


def test_loaded_file_keeps_status_when_preceding_file_fails(spark, store):
    loading.load_until_invalid_file(store, make_feed_df(spark, {"file_name": "b.csv"}))
    log_df = loading.load_until_invalid_file(
        store, make_feed_df(spark, {"file_name": "b.csv"}, {"qty": None})
    )
    assert format_rows(log_df) == ["a.csv failed 3", "b.csv loaded None"]


def test_only_affected_year_partitions_are_rewritten(spark, store):
    loading.rewrite_affected_years(
        store, make_feed_df(spark, {"date_text": "1/1/2020"}, {})
    )
    dirs_before = set(store.snapshot().folders(SALES))
    late_feed_df = make_feed_df(
        spark, {"file_name": "b.csv"}, {"file_name": "b.csv", "date_text": "1/1/2031"}
    )
    for _ in range(2):
        loading.rewrite_affected_years(store, late_feed_df)
    unchanged_dirs = dirs_before & set(store.snapshot().folders(SALES))
    assert [Path(path).name for path in unchanged_dirs] == ["year=2020"]
    assert format_rows(loading.growth_by_year(store.snapshot(), since_run=1)) == [
        "2020 1 0 10.0000",
        "2021 2 1 20.0000",
        "2031 1 1 10.0000",
    ]


def test_unpartitioned_table_is_partitioned_in_place(spark, store):
    store.replace(
        SALES, make_sales_df(spark, {}, {"date_text": "1/1/1999"}).drop("year")
    )
    loading.split_by_year(store)
    loading.load_new_files(store, make_feed_df(spark, {}))
    partition_dirs = store.snapshot().folders(SALES)
    assert [Path(path).name for path in partition_dirs] == ["year=1999", "year=2021"]


def test_bucketed_table_appends_only_changed_keys_and_compacts_stale_rows(spark, store):
    table = BucketedTable("counts", ("id",), max_appends=3)
    stored_row_counts = []
    for n_changed in (100, 2, 2, 2):
        with store.draft() as draft:
            changes_df = spark.range(n_changed).withColumn("n", F.lit(1))
            table.merge(
                draft,
                changes_df,
                lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
            )
        stored_row_counts.append(store.read("counts").count())
    assert stored_row_counts == [100, 102, 104, 100]
    assert format_rows(table.read(store.snapshot()).filter("id < 3")) == [
        "0 4",
        "1 4",
        "2 1",
    ]


def test_single_key_merge_reads_and_writes_only_one_bucket(spark, store):
    table = BucketedTable("counts", ("id",), max_appends=1)
    files_read = []

    def sum_counts(df):
        files_read.extend(df.inputFiles())
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    bucket_dirs = []
    for n_changed in (200, 1):
        with store.draft() as draft:
            table.merge(
                draft, spark.range(n_changed).withColumn("n", F.lit(1)), sum_counts
            )
        bucket_dirs.append(set(store.snapshot().folders("counts")))
    [replaced_dir] = bucket_dirs[0] - bucket_dirs[1]
    assert len(bucket_dirs[0]) == len(bucket_dirs[1]) > 4
    assert {Path(file).parent.name for file in files_read} == {Path(replaced_dir).name}


@pytest.fixture
def fragmented(spark, store, small_dir):
    store.replace(SALES, read_sales(spark, small_dir).repartition(6), "year")
    return store


def test_compaction_preserves_rows_and_uses_target_file_size(fragmented):
    rows_before = format_rows(fragmented.read(SALES))
    file_counts = shards.compact(fragmented, target_file_bytes=60_000).collect()
    assert format_rows(fragmented.read(SALES)) == rows_before
    assert all(1 <= row.files_after <= row.files_before for row in file_counts)
    assert all(
        1 < row.files_after < 6 for row in file_counts if 2020 <= row.year <= 2023
    )

    assert {row.files_after for row in shards.compact(fragmented).collect()} == {1}
    version = fragmented.snapshot().version
    shards.compact(fragmented)
    assert fragmented.snapshot().version == version


def test_compaction_that_changes_rows_is_not_committed(fragmented, monkeypatch):
    def corrupt_rows(sales_df, years):
        return sales_df.filter(F.col("year").isin(list(years))).withColumn(
            "cust", F.lower("cust")
        )

    monkeypatch.setattr(shards, "_into_files", corrupt_rows)
    with pytest.raises(DataQualityError):
        shards.compact(fragmented)
    assert fragmented.snapshot().version == 1
