"""Check that feeds above the broadcast threshold return the same results with minimal shuffling."""

import gzip
import re
from collections.abc import Iterator
from datetime import datetime
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import orders
from tallyhouse.operators.lookup import (
    fits_broadcast,
    lookup_packed_id,
    select_hot_key_rows,
    split_by_bloom_filter,
    filter_by_batch_keys,
)
from tallyhouse.operators.repeats import split_duplicate_candidates
from tallyhouse.plans import loading, upkeep
from tallyhouse.plans.sales import clean_sales, screen
from tallyhouse.quality.constraints import repeated_transactions
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store
from tallyhouse.sources.writing import unsorted_writes
from tallyhouse.streaming import customers, totals
from tallyhouse.streaming.sink import write_to_store
from tests.support import (
    LARGE_DATA_SETTINGS,
    PREFILTER_SETTINGS,
    make_large_feed,
    plans_run,
    settings,
    count_shuffled_rows,
    make_table_df,
    format_rows,
)


@pytest.fixture(autouse=True)
def sifting(spark) -> Iterator[None]:
    with settings(spark, PREFILTER_SETTINGS):
        yield


@pytest.fixture(scope="module")
def feed(spark) -> DataFrame:
    return make_large_feed(spark)


@pytest.fixture
def awkward(spark, awkward_dir) -> DataFrame:
    return Feeds(spark, awkward_dir).transactions()


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the number of transaction rows shuffled by each Parquet write."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        shuffle_counts.append(count_shuffled_rows(writer._df, "txn_id"))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return shuffle_counts


def assert_prefilter_preserves_results(transform, df: DataFrame) -> None:
    with settings(df.sparkSession, LARGE_DATA_SETTINGS):
        baseline_df = transform(df)
        expected = baseline_df.dtypes, format_rows(baseline_df)
    prefiltered_df = transform(df)
    assert (prefiltered_df.dtypes, format_rows(prefiltered_df)) == expected


@pytest.mark.parametrize("n_keys", [0, 50, 3000])
def test_bloom_filter_split_keeps_all_rows_without_false_negatives(spark, n_keys):
    split_dfs = split_by_bloom_filter(spark.range(4000), spark.range(n_keys), ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(4000))
    assert set(range(n_keys)) <= set(candidate_ids) and len(candidate_ids) <= 2 * n_keys


def test_detects_duplicates_for_any_key_value_and_frequency(spark):
    key_counts = {
        -(2**63): 2,
        -33: 3,
        -1: 2,
        0: 5,
        1: 1,
        2: 4,
        31: 2,
        32: 1,
        64: 3,
        2**63 - 1: 1025,
    }
    rows = [
        (file, key)
        for file in ("a", None)
        for key, count in key_counts.items()
        for _ in range(count)
    ]
    rows = spark.createDataFrame(
        [*rows, ("a", None), ("b", 0)], "file string, n bigint"
    )
    candidates_df, unique_df = split_duplicate_candidates(rows, "file", "n")
    assert format_rows(candidates_df.union(unique_df)) == format_rows(rows)
    assert unique_df.groupBy("file", "n").count().agg(F.max("count")).first()[0] == 1


def test_clean_sales_shuffles_only_duplicates(feed, awkward):
    assert count_shuffled_rows(clean_sales(feed), "cust") < 100
    assert_prefilter_preserves_results(clean_sales, awkward)


def test_screen_shuffles_only_duplicates(feed, awkward):
    assert count_shuffled_rows(screen(feed), "cust") < 100
    assert_prefilter_preserves_results(screen, awkward)


def test_feed_reader_uses_small_splits_unless_overridden(spark):
    session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    Feeds(session, "feeds")
    assert session.conf.get(conf_key) == "32m"
    session.conf.set(conf_key, "1g")
    Feeds(session, "feeds")
    assert session.conf.get(conf_key) == "1g"


def make_void_corrections_df(spark, file_name: str) -> DataFrame:
    void_fields = {
        "issued_at": datetime(2022, 1, 1),
        "kind": "void",
        "file_name": file_name,
    }
    txn_ids = [*range(40), *range(2000, 2040)]
    rows = (
        void_fields | {"correction_id": txn_id, "txn_id": txn_id} for txn_id in txn_ids
    )
    return make_table_df(spark, "txn_corrections", *rows)


def test_claim_new_files_avoids_full_shuffle_with_many_files(store, feed):
    many_files_df = feed.withColumn("file_name", F.col("cust"))
    draft = store.draft()
    loading.claim_new_files(draft, many_files_df.filter("file_name < 'c2'"))
    new_rows_df = loading.claim_new_files(draft, many_files_df)
    assert format_rows(new_rows_df, *feed.columns) == format_rows(
        many_files_df.filter("file_name >= 'c2'")
    )
    assert count_shuffled_rows(new_rows_df, "txn_id") < 100


@pytest.mark.parametrize("step, n_shuffled", [(2, 0), (64, 4999)])
def test_packed_id_lookup_avoids_shuffle_for_dense_keys(spark, step, n_shuffled):
    df = spark.range(-2500, 2500).withColumn("key", F.nullif("id", F.lit(4)))
    lookup_df = spark.range(-200, 200).selectExpr(
        f"id * {step} AS key", "pmod(id, 70) + 1 AS number"
    )
    result_df = lookup_packed_id(df, lookup_df, "key", "number", spread=["id"])
    expected_df = df.join(lookup_df, "key")
    assert (result_df.dtypes, format_rows(result_df)) == (
        expected_df.dtypes,
        format_rows(expected_df),
    )
    assert count_shuffled_rows(result_df, "id") == n_shuffled


def test_repeated_transactions_shuffles_only_duplicates(feed, awkward):
    assert count_shuffled_rows(repeated_transactions(feed), "cust") < 200
    assert_prefilter_preserves_results(repeated_transactions, awkward)


def test_filter_by_batch_keys_avoids_full_shuffle_for_large_batch(feed):
    batch_df = feed.filter("txn_id < 50")
    result_df = filter_by_batch_keys(feed, batch_df, ["file_name", "txn_id"])
    assert format_rows(result_df, *feed.columns) == format_rows(batch_df)
    assert count_shuffled_rows(result_df, "cust") < 100


def test_large_year_partition_is_rewritten_without_extra_shuffle(store, feed, shuffled):
    for file_name in "ab":
        loading.rewrite_affected_years(
            store, feed.filter(F.col("file_name") == file_name)
        )
    assert sum(shuffled) < 1.05 * feed.count()
    assert store.snapshot().count_writes("sales", 2021) == 1
    assert format_rows(store.read("sales")) == format_rows(clean_sales(feed))


def test_only_purchases_of_returned_items_are_shuffled(feed, monkeypatch):
    shuffle_counts = []
    original_first_per_key = orders.first_per_key

    def first_per_key_spy(df, *args):
        shuffle_counts.append(count_shuffled_rows(df, "txn_id"))
        return original_first_per_key(df, *args)

    monkeypatch.setattr(orders, "first_per_key", first_per_key_spy)
    return_cols = {
        "cust": F.expr("string(txn_id % 2000)"),
        "qty": F.expr("if(txn_id < 50, -1, 1)"),
    }
    result_df = orders.match_returns_to_purchases(
        clean_sales(feed.withColumns(return_cols))
    )
    assert format_rows(result_df, "txn_id", "match_txn_id") == sorted(
        f"{n} {n + 2000}" for n in range(50)
    )
    assert sum(shuffle_counts) < 100


def assign_ids(store: Store, feed_df: DataFrame) -> DataFrame:
    draft = store.draft()
    upkeep.extend_dimensions(draft, feed_df)
    return upkeep.with_stored_ids(draft, materialize(screen(feed_df)))


def test_id_lookup_avoids_shuffle_for_hot_customer_keys(spark, store, feed):
    skewed_cols = {
        "cust": F.expr("if(line_no % 3 = 0, nullif(cust, 'c7'), 'Zeta Clinic')"),
        "country": F.expr("if(cust = 'c8', NULL, country)"),
        "prod": F.expr("if(line_no % 50 = 0, NULL, prod)"),
        "unitcost": F.expr("string(line_no % 4)"),
    }
    result_df = assign_ids(store, feed.withColumns(skewed_cols))
    assert 0 < count_shuffled_rows(result_df, "txn_id") < 0.35 * feed.count()
    actual = format_rows(result_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert actual == format_rows(assign_ids(store, feed.withColumns(skewed_cols)))


def test_hot_key_selection_fits_broadcast_and_keeps_all_rows_per_key(spark):
    lookup_df = spark.range(2000).selectExpr("id % 1000 AS key", "id AS value")
    usage_df = spark.range(100_000).selectExpr("if(id % 2 = 0, 4, id % 1000) AS key")
    hot_rows_df = select_hot_key_rows(lookup_df, usage_df, ["key"])
    rows_per_key = dict(hot_rows_df.groupBy("key").count().collect())
    assert (
        fits_broadcast(hot_rows_df)
        and 4 in rows_per_key
        and set(rows_per_key.values()) == {2}
    )
    assert select_hot_key_rows(lookup_df, usage_df.limit(0), ["key"]).isEmpty()


@pytest.mark.parametrize(
    "n_tasks, join", [(16, "ShuffledHashJoin"), (2, "SortMergeJoin")]
)
def test_customer_lookup_uses_hash_join_when_partitions_fit_in_memory(
    spark, store, feed, n_tasks, join
):
    with settings(spark, {"spark.sql.shuffle.partitions": str(n_tasks)}):
        result_df = assign_ids(store, feed)
        assert join in result_df._jdf.queryExecution().executedPlan().toString()
        assert set(format_rows(result_df, "cust", "customer_id")) == {
            f"c{n} {n + 1}" for n in range(200)
        }


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, store):
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", "int(1990 + id % 40) AS year"
    )
    assert format_rows(store.replace("sales", df, "year")) == format_rows(df)


def test_unsorted_writes_restores_session_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with unsorted_writes(session):
        with pytest.raises(KeyError), unsorted_writes(session):
            raise KeyError
        assert int(session.conf.get(conf_key)) > 0
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "0")
    with unsorted_writes(session):
        assert session.conf.get(conf_key) == "0"
    assert session.conf.get(conf_key, None) == "0"


@pytest.fixture
def bulky(spark) -> Iterator[None]:
    """Lower the split size so that a small feed spans many input splits."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        yield


def test_interrupted_large_load_resumes_without_full_shuffle(
    store, feed, bulky, shuffled
):
    loading.load_new_files(store, feed.filter("file_name = 'a'"))
    loading.ingest_rows(store.draft(), feed.filter("file_name = 'b'"))
    loading.load_new_files(store, feed)
    assert sum(shuffled) < 0.1 * feed.count()
    assert format_rows(store.read("sales")) == format_rows(clean_sales(feed))
    assert store.read("rejected_rows").count() == 40


def test_small_load_writes_one_file_per_year(store, feed):
    loading.load_new_files(store, materialize(feed.repartition(4)))
    assert len(store.read("sales").inputFiles()) == 1


@pytest.mark.parametrize("chosen, codec", [(None, "zstd"), ("snappy", "snappy")])
def test_sales_and_rejected_rows_use_zstd_unless_overridden(spark, chosen, codec):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    store = Store(session)
    loading.load_new_files(store, make_large_feed(session, 200))
    for table in ("sales", "rejected_rows"):
        assert {file.split(".")[-2] for file in store.read(table).inputFiles()} == {
            codec
        }


def test_large_table_is_partitioned_by_year_without_shuffle(
    store, feed, bulky, shuffled
):
    sales_df = clean_sales(
        feed.withColumn("date_text", F.expr("'1/15/202' || line_no % 3"))
    )
    store.replace("sales", sales_df.drop("year"))
    shuffled.clear()
    loading.split_by_year(store)
    assert sum(shuffled) == 0
    assert len(store.snapshot().folders("sales")) == 3
    assert format_rows(store.read("sales")) == format_rows(sales_df)


def make_feed_stream(feed_df: DataFrame, base_dir) -> DataFrame:
    feed_df.write.parquet(str(base_dir / "inbox"))
    return feed_df.sparkSession.readStream.schema(feed_df.schema).parquet(
        str(base_dir / "inbox")
    )


@pytest.fixture
def split_per_file(spark) -> Iterator[None]:
    """Force Spark to read each file in a separate task."""
    with settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        yield


def get_txn_shuffle_partition_counts(plans: list[str]) -> set[int]:
    """Return the distinct partition counts of shuffles keyed on transaction ID."""
    counts = re.findall(
        r"hashpartitioning\(.*txn_id#.*, (\d+)\), ENSURE", "\n".join(plans)
    )
    return set(map(int, counts))


def test_restarted_sliding_revenue_stream_scales_shuffle_partitions_per_batch(
    spark, store, feed, split_per_file, tmp_path
):
    inbox = str(tmp_path / "inbox")
    partition_counts = []
    for file_name, n_splits in {"x": 1, "y": 9, "z": 2}.items():
        batch_df = feed.filter("file_name = 'a'").withColumn(
            "file_name", F.lit(file_name)
        )
        batch_df.repartition(n_splits).write.parquet(inbox, mode="append")
        stream_df = spark.readStream.schema(feed.schema).parquet(inbox)
        with plans_run(spark) as plans:
            totals.track_sliding_revenue(stream_df, store).awaitTermination()
        partition_counts.append(get_txn_shuffle_partition_counts(plans))
    assert partition_counts == [{4}, {9}, {4}]
    assert (
        format_rows(store.read("sliding_revenue"), "n_sales", "revenue")
        == ["5940 59400.0000"] * 4
    )


@pytest.fixture(scope="module")
def backlog(tmp_path_factory) -> str:
    """Write five 10 MB Parquet files, each with 10,000 rows of incompressible random bytes."""
    backlog_dir = tmp_path_factory.mktemp("backlog")
    rng = Random(0)
    for file_index in range(5):
        table = pa.table({"key": [rng.randbytes(1000) for _ in range(10_000)]})
        pq.write_table(table, backlog_dir / f"{file_index}.parquet")
    return str(backlog_dir)


def measure_max_task_rows(session: SparkSession, backlog_dir: str) -> list[int]:
    """Stream a backlog and return the maximum rows per task after the scan and after a shuffle."""
    max_row_counts = []

    def record_max_rows(_, batch_df: DataFrame) -> None:
        for df in (batch_df, batch_df.repartition("key")):
            counts_df = df.groupBy(F.spark_partition_id()).agg(F.count("key"))
            max_row_counts.append(max(n for _, n in counts_df.collect()))

    # Let data size alone determine the task count, as it would for a backlog that uses all cores.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    stream_df = session.readStream.schema("key binary").parquet(backlog_dir)
    write_to_store(
        stream_df, Store(session), "sizes", record_max_rows
    ).awaitTermination()
    return max_row_counts


def test_stream_limits_partition_size_when_processing_backlog(spark, backlog):
    session = spark.newSession()
    max_scan_rows, max_shuffle_rows = measure_max_task_rows(session, backlog)
    assert max_scan_rows == 30_000 and max_shuffle_rows < 30_000
    assert (
        session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
        is None
    )


def test_stream_respects_configured_partition_sizes(spark, backlog):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    assert measure_max_task_rows(session, backlog) == [50_000, 50_000]


def test_current_buying_spells_are_read_without_pre_shuffle_sort(spark, store):
    for rows in ([("a", 1), ("a", 2), ("b", 3)], [("a", 4), ("a", 5)]):
        with store.draft() as draft:
            customers.BUYING_SPELLS.put(
                draft, spark.createDataFrame(rows, "cust string, n int")
            )
    current_df = customers.BUYING_SPELLS.read(store.snapshot())
    plan = current_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Sort" not in plan.partition("Exchange")[2]
    assert format_rows(current_df) == ["a 4", "a 5", "b 3"]
