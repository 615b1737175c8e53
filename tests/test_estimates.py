"""Compare sketch estimates and samples with exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import queries as analytics
from tallyhouse.analytics import sketches
from tallyhouse.plans.sales import read_sales
from tallyhouse.quality import audit
from tallyhouse.quality import queries as quality
from tallyhouse.schemas import TRANSACTION_COLUMNS
from tests.support import query_rows, make_sales_df, format_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int, total: int | None = None):
    return pytest.approx(exact, abs=max(2, 0.05 * (total or exact)))


def test_feed_profile(spark, data_dir):
    expected = []
    for column in TRANSACTION_COLUMNS:
        name = column.name
        max_length_expr = f"max(length({name}))" if column.type == "string" else "NULL"
        agg_exprs = f"count(*), count(*) - count({name}), {max_length_expr}, count(DISTINCT {name})"
        [(*exact_metrics, n_distinct)] = query_rows(
            data_dir, f"SELECT {agg_exprs} FROM txn_feed"
        )
        expected.append((name, *exact_metrics, approx_estimate(n_distinct)))
    assert quality.approx_feed_profile(spark, data_dir).collect() == expected


def test_active_customers(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT prod, period, count(*), count(DISTINCT cust)
           FROM (SELECT *, unnest([strftime(txn_date, '%Y-%m'), year::TEXT, 'all']) AS period
                 FROM reported_sales)
           GROUP BY ALL""",
    )
    actual = analytics.approx_active_customers(spark, data_dir).collect()
    assert sorted(actual) == [
        (*row[:3], approx_estimate(row[3])) for row in sorted(exact)
    ]


def test_customer_retention(spark, data_dir):
    exact = query_rows(
        data_dir,
        """SELECT prod, shown, count(*) FILTER (now AND past), count(*) FILTER (NOT past),
                  count(*) FILTER (NOT now)
           FROM (SELECT prod, shown, cust, max(year) = shown AS now, min(year) < shown AS past
                 FROM (SELECT *, unnest([year, year + 1]) AS shown FROM sales WHERE qty > 0)
                 WHERE shown BETWEEN 2021 AND 2023 GROUP BY prod, shown, cust)
           GROUP BY ALL""",
    )
    expected = [
        (*row[:2], *(approx_estimate(n, sum(row[2:])) for n in row[2:]))
        for row in sorted(exact)
    ]
    assert (
        sorted(analytics.approx_customer_retention(spark, data_dir).collect())
        == expected
    )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    row_id = F.col("id")
    sales_df = spark.range(600_000).select(
        F.lit("Alpha").alias("prod"),
        F.lit(1).alias("qty"),
        (row_id % 500_000).cast("string").alias("cust"),
        F.when(row_id < 200_000, 2022).otherwise(2023).alias("year"),
    )
    sales_df = sales_df.withColumn(
        "txn_date", F.make_date("year", F.crc32("cust") % 12 + 1, F.lit(1))
    )
    monthly_df = sketches.monthly_customer_sketches(sales_df)
    assert monthly_df.agg(F.max(F.length("customers"))).first()[0] < 8300
    overall = sketches.active_customers(monthly_df).filter("period = 'all'").first()
    assert overall.approx_customers == approx_estimate(500_000)
    retention = sketches.customer_retention(sales_df).filter("year = 2023").first()
    assert retention[2:] == tuple(
        approx_estimate(n, 500_000) for n in (100_000, 300_000, 100_000)
    )


def test_sale_quantiles(spark, data_dir):
    groups = query_rows(
        data_dir, "SELECT country, year, list(amount) FROM reported_sales GROUP BY ALL"
    )
    actual = {
        row[:2]: row
        for row in analytics.approx_sale_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for country, year, amounts in groups:
        row = actual[country, year]
        assert row.n_sales == len(amounts)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in amounts
            assert sum(amount < row[name] for amount in amounts) <= (
                quantile + 0.002
            ) * len(amounts)
            assert sum(amount <= row[name] for amount in amounts) >= (
                quantile - 0.002
            ) * len(amounts)


def test_quantile_preserves_amounts_beyond_double_precision(spark):
    sales_df = make_sales_df(spark, {"qty": 2**31 - 1, "unitcost": "9999999999.9999"})
    assert format_rows(sketches.sale_quantiles(sales_df), "p50") == format_rows(
        sales_df, "amount"
    )


def test_audit_sample_selects_up_to_five_sales_per_stratum(spark, data_dir):
    population = query_rows(
        data_dir,
        """SELECT rep_id, year, count(*) OVER (PARTITION BY rep_id, year), file_name, txn_id, amount
           FROM reported_sales""",
    )
    sample = quality.audit_sample(spark, data_dir).collect()
    distinct_sales = {(*row[:2], *row[3:]) for row in sample}
    assert len(distinct_sales) == len(sample) and distinct_sales <= set(population)
    stratum_sizes = Counter(row[:2] for row in population)
    expected = [
        (*stratum, n + 1)
        for stratum, size in stratum_sizes.items()
        for n in range(min(size, 5))
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected)


def test_audit_sample_is_deterministic_and_unbiased(spark, medium_dir):
    sales_df = read_sales(spark, medium_dir)
    sample = audit.sample_per_rep(sales_df).collect()
    assert sorted(sample) == sorted(
        audit.sample_per_rep(sales_df.repartition(3)).collect()
    )
    ntile_rows = query_rows(
        medium_dir,
        """SELECT file_name, txn_id,
                  ntile(2) OVER (PARTITION BY rep_id, year ORDER BY file_name, line_no)
           FROM reported_sales""",
    )
    ntile_by_txn = {row[:2]: row[2] for row in ntile_rows}
    in_first_half = [
        ntile_by_txn[row.file_name, row.txn_id] == 1
        for row in sample
        if row.stratum_sales >= 100
    ]
    assert sum(in_first_half) / len(in_first_half) == pytest.approx(
        0.5, abs=0.01 + 2 / len(in_first_half) ** 0.5
    )
