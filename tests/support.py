"""Test helpers for building small inputs and comparing Spark results with DuckDB."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.definitions import sql_definition, with_shared_ctes
from tallyhouse.plans.sales import clean_sales
from tallyhouse.sources.scratch import materialize
from tests.awkward_feeds import SCHEMAS

# Disable automatic broadcast joins and AQE coalescing of small shuffle partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# All but the smallest tables exceed this broadcast threshold, which triggers prefiltering.
PREFILTER_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "2k"}

HEADER = '"txnID","date","cust","prod","qty","unitcost","country","repID"'

DEFAULT_SALE = {
    "date_text": "1/15/2021",
    "cust": "Zeta Clinic",
    "prod": "Alpha",
    "qty": 1,
    "unitcost": "10",
    "country": "Norland",
    "rep_id": 1,
    "file_name": "a.csv",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_table_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with the given feed table's schema; omitted columns are null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def make_feed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a feed with consecutive line numbers; each dict overrides a valid default sale."""
    rows_with_defaults = (
        {**DEFAULT_SALE, "txn_id": row_number, "line_no": row_number + 1, **row}
        for row_number, row in enumerate(rows, start=1)
    )
    return make_table_df(spark, "txn_feed", *rows_with_defaults)


def make_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_sales(make_feed_df(spark, *rows))


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Return the rows as a sorted list of space-separated strings."""
    return sorted(
        " ".join(map(str, row)) for row in df.select(*columns or "*").collect()
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the records written by shuffles that include `column`."""

    def count_shuffle_records(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        child_records = sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node_name == "Exchange" and column in node.schema().fieldNames():
            return child_records + node.metrics().apply("shuffleRecordsWritten").value()
        return child_records

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans executed in the block."""
    plans = []
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().reverseIterator()

    executions = iter_executions_newest_first()
    baseline_id = executions.next().executionId() if executions.hasNext() else -1
    yield plans
    executions = iter_executions_newest_first()
    while (
        executions.hasNext()
        and (execution := executions.next()).executionId() > baseline_id
    ):
        plans.append(execution.physicalPlanDescription())


def detect_sorted_writes(plans: list[str], output_dir: str) -> list[bool]:
    """For each write whose path contains `output_dir`, return whether its tasks sort their rows."""
    write_plans = (
        plan for plan in plans if re.search(rf"Arguments: \S*{output_dir}", plan)
    )
    return [bool(re.search(r"WriteFiles \(\d+\)\W+Sort", plan)) for plan in write_plans]


def make_large_feed(spark: SparkSession, n_rows: int = 4000) -> DataFrame:
    """Materialize a feed of valid rows from two source files, with 1% duplicate transaction IDs."""
    rows = (
        {
            "txn_id": n - (n % 100 == 99),
            "cust": f"c{n % 200}",
            "file_name": "ab"[2 * n // n_rows],
        }
        for n in range(n_rows)
    )
    return materialize(make_feed_df(spark, *rows))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB with the shared CTEs, such as `sales`, and return its rows."""
    return _to_tuples(run_sql(data_dir, with_shared_ctes(statement)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_definition(spark: SparkSession, query, data_dir: str) -> None:
    """Assert that schema and rows match the SQL definition, with a tolerance for doubles only."""
    actual, expected = query(spark, data_dir).toArrow(), run_sql(
        data_dir, sql_definition(query)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types

    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.schema.names if name not in double_cols]
    assert Counter(_to_tuples(actual.select(exact_cols))) == Counter(
        _to_tuples(expected.select(exact_cols))
    )
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in double_cols:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        )
        assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-12
        )
