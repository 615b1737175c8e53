"""Test the physical plan properties that determine whether jobs scale to large data."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years
from tallyhouse.plans import loading, shards
from tallyhouse.plans.sales import read_sales
from tallyhouse.sources.csv_files import parse_lines, get_valid_records
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import checkpoint_if_needed, materialize
from tests.support import make_sales_df


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_read_sales_scans_parses_and_shuffles_once(spark, small_dir):
    plan = get_executed_plan(read_sales(spark, small_dir).filter(in_years([2021])))
    assert [
        plan.count(pattern) for pattern in ("FileScan", "Exchange", "RLIKE(date_text")
    ] == [1, 1, 1]


def test_partial_deduplication_runs_before_shuffle(spark, small_dir):
    pre_shuffle_plan = get_executed_plan(read_sales(spark, small_dir)).partition(
        "Exchange"
    )[2]
    assert "row_number(), 1, Partial" in pre_shuffle_plan


def test_unused_columns_are_not_shuffled(spark, small_dir):
    plan = get_executed_plan(read_sales(spark, small_dir).agg(F.sum("qty")))
    shuffle_input = plan.partition("Partial")[2].partition("Filter")[0]
    assert (
        "qty#" in shuffle_input
        and "cust#" not in shuffle_input
        and "prod#" not in shuffle_input
    )


def test_csv_lines_are_split_once(spark, small_dir):
    lines_df = Feeds(spark, small_dir).csv_lines()
    assert (
        get_executed_plan(get_valid_records(parse_lines(lines_df))).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_year_filter_prunes_partitions(spark, store, small_dir):
    loading.load_new_files(store, Feeds(spark, small_dir).transactions())
    sales_df = store.read("sales")
    partition_filters = get_executed_plan(sales_df.filter(in_years([2021]))).partition(
        "PartitionFilters: ["
    )[2]
    assert "= 2021" in partition_filters.partition("]")[0]


@pytest.fixture
def written(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_load_validates_once_for_sales_and_rejected_rows(
    spark, store, small_dir, as_if_large, written
):
    loading.load_new_files(store, Feeds(spark, small_dir).transactions())
    [plan] = [plan for plan in written.values() if "date_text" in plan]
    assert [
        plan.count(pattern) for pattern in ("FileScan", "SortMergeJoin", "REBALANCE")
    ] == [1, 1, 1]
    assert not store.read("rejected_rows").isEmpty()


def test_compaction_does_not_sort(spark, store, written):
    for _ in range(2):
        with store.draft() as draft:
            draft.append(
                "sales", make_sales_df(spark, {}, {"date_text": "1/1/2022"}), "year"
            )
    written.clear()
    shards.compact(store)
    assert written and not any("Sort" in plan for plan in written.values())
    assert sorted(path.rpartition("/")[2] for path in written) == [
        "year=2021",
        "year=2022",
    ]


def test_checkpoint_is_skipped_for_materialized_table(spark):
    materialized_df = materialize(spark.range(3)).toDF("renamed")
    filtered_df = materialized_df.filter("renamed > 0")
    derived_df = materialized_df.select(F.rand())
    assert checkpoint_if_needed(materialized_df) is materialized_df
    assert (
        checkpoint_if_needed(filtered_df) is not filtered_df
        and checkpoint_if_needed(derived_df) is not derived_df
    )
