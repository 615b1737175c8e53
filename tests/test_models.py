"""Test the models against brute-force results or by their accuracy on holdout data."""

import itertools
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import named_queries
from tallyhouse.models import (
    anomalies,
    churn,
    forecast,
    order_size,
    queries,
    recommendations,
    segments,
    workload,
)
from tallyhouse.plans import dimensions
from tallyhouse.plans.sales import read_sales
from tallyhouse.sources.feeds import Feeds
from tests.brute_force import components, within_one_edit
from tests.support import query_rows, make_sales_df, make_table_df, format_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def make_reps_df(spark, *rows: dict):
    return dimensions.build_reps(make_table_df(spark, "rep_feed", *rows))


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in named_queries().values()
        if query.__module__ == queries.__name__
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_name_clusters_match_brute_force(spark, data_dir):
    counts = dict(
        query_rows(
            data_dir, "SELECT cust, count(*) FROM feed WHERE cust NOTNULL GROUP BY cust"
        )
    )
    normalized = {
        name: unicodedata.normalize("NFC", name).lower().replace(" ", "")
        for name in counts
    }
    pairs = itertools.combinations_with_replacement(counts, 2)
    edges = [(a, b) for a, b in pairs if within_one_edit(normalized[a], normalized[b])]
    clusters = defaultdict(list)
    for name, root in components(edges).items():
        clusters[root].append(name)
    expected = [
        (name, counts[name], min(names, key=lambda n: (-counts[n], n)), len(names))
        for names in clusters.values()
        for name in names
    ]
    assert sorted(queries.customer_name_clusters(spark, data_dir).collect()) == sorted(
        expected
    )


def test_rep_effects_match_ridge_regression(spark, data_dir):
    sales = query_rows(
        data_dir, "SELECT rep_id, prod, ln(qty) FROM reported_sales WHERE qty > 0"
    )
    mean = np.mean([sale[2] for sale in sales])
    feature_index = {
        key: n for n, key in enumerate({key for sale in sales for key in sale[:2]})
    }
    matrix = 10 * np.eye(len(feature_index))
    target = np.zeros(len(feature_index))
    for rep_id, prod, y in sales:
        indices = [feature_index[rep_id], feature_index[prod]]
        matrix[np.ix_(indices, indices)] += 1
        target[indices] += y - mean
    factors = np.exp(np.linalg.lstsq(matrix, target)[0])

    effects_df = order_size.fit_rep_effects(read_sales(spark, data_dir))
    assert sorted(effects_df.collect()) == [
        (rep_id, n_sales, pytest.approx(factors[feature_index[rep_id]], rel=1e-4))
        for rep_id, n_sales in sorted(Counter(sale[0] for sale in sales).items())
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    monthly_totals = query_rows(
        data_dir,
        "SELECT prod, year, month, sum(qty) FROM reported_sales WHERE qty > 0 GROUP BY ALL",
    )
    units = Counter({row[:3]: row[3] for row in monthly_totals})
    train_products = sorted({prod for prod, year, _ in units if year < 2023})
    rows = sorted(queries.demand_forecast(spark, data_dir).collect())
    assert [row[:4] for row in rows] == [
        (prod, month, units[prod, 2023, month], units[prod, 2022, month])
        for prod in train_products
        for month in range(1, 13)
    ]
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert abs(predicted - actual).sum() < abs(baseline - actual).sum()


def test_forecast_extrapolates_trend_and_ignores_holdout_year(spark):
    rising_sales = [
        {"date_text": f"{n % 12 + 1}/1/{2020 + n // 12}", "qty": 100 + 10 * n}
        for n in range(36)
    ]
    sales_df = make_sales_df(
        spark, *rising_sales, {"date_text": "5/1/2023", "qty": 10**6}
    )
    rows = forecast.forecast_monthly_demand(sales_df).orderBy("month").collect()
    assert [row.forecast_units for row in rows] == pytest.approx(range(460, 580, 10))


def test_forecast_is_robust_to_quantity_outlier(spark):
    constant_sales = [
        {"date_text": f"{n % 12 + 1}/1/{2020 + n // 12}", "qty": 100} for n in range(36)
    ]
    rows = forecast.forecast_monthly_demand(
        make_sales_df(spark, *constant_sales, {"qty": 10**9})
    ).collect()
    assert [row.forecast_units for row in rows] == pytest.approx([100] * 12, rel=0.05)


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_churn_risk_is_calibrated_and_ranks_better_than_recency(spark, medium_dir):
    expected = query_rows(
        medium_dir,
        """SELECT cust, DATE '2023-07-01' - max(txn_date) FILTER (txn_date < '2023-07-01') AS days,
                  max(txn_date) < '2023-07-01'
           FROM sales WHERE qty > 0 AND txn_date BETWEEN '2022-07-01' AND '2023-12-31'
           GROUP BY cust HAVING days NOTNULL""",
    )
    sales_df = read_sales(spark, medium_dir)
    rows = sorted(churn.predict_churn_risk(sales_df).collect())
    assert [row[:3] for row in rows] == sorted(expected)
    _, recency, churned, risk = map(np.array, zip(*rows))
    assert area_under_curve(risk, churned) > area_under_curve(recency, churned)
    assert risk.mean() == pytest.approx(churned.mean(), abs=0.05)

    rows_without_holdout = sorted(
        churn.predict_churn_risk(sales_df.filter("txn_date < '2023-07-01'")).collect()
    )
    assert [row.risk for row in rows_without_holdout] == pytest.approx(risk)


def test_churn_risk_handles_empty_training_set(spark):
    [row] = churn.predict_churn_risk(
        make_sales_df(spark, {"date_text": "7/1/2022"})
    ).collect()
    assert (row.recency_days, row.churned) == (365, True) and 0 <= row.risk <= 1


def test_churn_risk_handles_constant_features(spark):
    initial_sales = [{"cust": name, "date_text": "6/1/2022"} for name in "ab"]
    sales_df = make_sales_df(
        spark, *initial_sales, {"cust": "a", "date_text": "6/1/2023"}
    )
    [row] = churn.predict_churn_risk(sales_df).collect()
    assert 0 <= row.risk <= 1


def test_segments_converge_to_compact_clusters(spark, data_dir):
    expected = query_rows(
        data_dir,
        """SELECT cust, count(DISTINCT txn_date), count(DISTINCT prod), avg(qty)
           FROM reported_sales WHERE qty > 0 GROUP BY cust""",
    )
    rows = sorted(queries.customer_segments(spark, data_dir).collect())
    assert [row[:4] for row in rows] == [pytest.approx(row) for row in sorted(expected)]
    features, labels = np.log([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(1, 7))
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(1, 7)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == labels).mean() >= 0.95
    assert ((features - centroids[labels - 1]) ** 2).sum() <= (features**2).sum() / 2


def test_identical_customers_share_one_segment(spark):
    sales_df = make_sales_df(spark, *({"cust": name} for name in "abc"))
    assert format_rows(segments.segment_customers(sales_df), "segment") == ["1"] * 3


def get_products_by_customer(data_dir: str, years: str) -> dict[str, set]:
    sql = f"SELECT cust, list(prod) FROM reported_sales WHERE qty > 0 AND {years} GROUP BY 1"
    return defaultdict(
        set, {cust: set(prods) for cust, prods in query_rows(data_dir, sql)}
    )


@pytest.mark.parametrize("cells_per_task", [200, 1 << 22])
def test_recommends_up_to_five_new_products_per_customer(
    spark, awkward_dir, as_if_large, cells_per_task
):
    train = get_products_by_customer(awkward_dir, "year < 2023")
    holdout = get_products_by_customer(awkward_dir, "year = 2023")
    train_products = set().union(*train.values())
    sales_df = read_sales(spark, awkward_dir)
    recommended_by_customer = defaultdict(list)
    recommendations_df = recommendations.recommend_products(
        sales_df, cells_per_task=cells_per_task
    )
    for row in sorted(recommendations_df.collect()):
        recommended_by_customer[row.cust].append(row.prod)
        assert (row.rank_no, row.hit) == (
            len(recommended_by_customer[row.cust]),
            row.prod in holdout[row.cust],
        )
    assert recommended_by_customer.keys() == train.keys()
    for cust, recommended in recommended_by_customer.items():
        candidates = train_products - train[cust]
        assert (
            len(recommended)
            == len(candidates.intersection(recommended))
            == min(5, len(candidates))
        )


def test_recommendations_are_limited_to_available_candidates(spark):
    sales_df = make_sales_df(
        spark, {"cust": "a"}, {"cust": "b"}, {"cust": "b", "prod": "Beta"}
    )
    assert format_rows(recommendations.recommend_products(sales_df)) == [
        "a 1 Beta False"
    ]


def test_rare_copurchased_product_ranks_first_in_large_catalog(spark):
    common_sales = [
        {"cust": f"c{(n + i) % 900}", "prod": f"p{n}"}
        for n in range(2200)
        for i in range(3)
    ]
    rare_sales = [{"cust": cust, "prod": prod} for cust, prod in ["ax", "ay", "bx"]]
    recommendations_df = recommendations.recommend_products(
        make_sales_df(spark, *common_sales, *rare_sales)
    )
    assert format_rows(
        recommendations_df.filter("cust = 'b' AND rank_no = 1"), "prod"
    ) == ["y"]


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    train = get_products_by_customer(medium_dir, "year < 2023")
    holdout = get_products_by_customer(medium_dir, "year = 2023")
    buyer_counts = Counter(prod for prods in train.values() for prod in prods)
    popular_products = sorted(
        buyer_counts, key=lambda prod: (-buyer_counts[prod], prod)
    )
    baseline_hits = sum(
        len(
            holdout[cust].intersection(
                [prod for prod in popular_products if prod not in purchased][:5]
            )
        )
        for cust, purchased in train.items()
    )
    assert (
        queries.product_recommendations(spark, medium_dir).filter("hit").count()
        > 1.3 * baseline_hits
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    normal_sales = [
        {
            "cust": f"Clinic {n % 2}",
            "rep_id": n % 2,
            "prod": f"Remedy {n % 2}",
            "qty": 90 + n % 21,
        }
        for n in range(400)
    ]
    overrides_by_reason = {
        "rep": {"rep_id": 1},
        "country": {"country": "Sudland"},
        "product": {"prod": "Remedy 1"},
        "quantity": {"qty": 10_000},
        "price": {"unitcost": "0"},
        "roster": {"date_text": "1/1/2021"},
    }
    sales_df = make_sales_df(
        spark,
        *(normal_sales[10] | override for override in overrides_by_reason.values()),
        *normal_sales,
    )
    reps_df = make_reps_df(
        spark, {"rep_id": 0, "rep_hire_date": "Jan 10 2021"}, {"rep_id": 1}
    )
    top_rows = (
        anomalies.compute_anomaly_scores(sales_df, reps_df)
        .orderBy(F.desc("score"))
        .take(len(overrides_by_reason))
    )
    assert {row.txn_id: row.main_reason for row in top_rows} == dict(
        enumerate(overrides_by_reason, start=1)
    )


def test_skew_handling_does_not_change_anomaly_scores(spark, awkward_dir):
    sales_df = read_sales(spark, awkward_dir)
    reps_df = dimensions.build_reps(Feeds(spark, awkward_dir).roster())
    max_sales = sales_df.groupBy("cust").count().agg(F.max("count")).first()[0]
    windowed_df = anomalies.compute_anomaly_scores(
        sales_df, reps_df, sales_per_window=max_sales
    )
    skew_handled_df = anomalies.compute_anomaly_scores(
        sales_df, reps_df, sales_per_window=max_sales - 1
    )
    assert format_rows(skew_handled_df) == format_rows(windowed_df)


def test_tenfold_prices_score_in_top_percentile_despite_zero_prices(spark, medium_dir):
    bucket = F.pmod(F.xxhash64("file_name", "txn_id"), F.lit(600))
    price = F.col("price") * F.when(bucket < 2, 10).when(bucket == 2, 0).otherwise(1)
    sales_df = read_sales(spark, medium_dir).withColumn("price", price)
    scores_df = anomalies.compute_anomaly_scores(
        sales_df, dimensions.build_reps(Feeds(spark, medium_dir).roster())
    )
    is_zero = F.col("price") == 0
    is_injected = bucket < 2
    rows = scores_df.select(
        "prod", F.year("txn_date"), "score", is_zero, is_injected
    ).collect()

    threshold = np.quantile([row.score for row in rows], 0.99)
    zero_price_groups = {row[:2] for row in rows if row[3]}
    injected_rows = [row for row in rows if row[4]]
    for subset in (
        injected_rows,
        [row for row in injected_rows if row[:2] in zero_price_groups],
    ):
        assert sum(row.score >= threshold for row in subset) >= 0.9 * len(subset) > 10


def test_every_sale_gets_one_finite_score(spark, data_dir):
    scores_df = queries.sale_anomaly_scores(spark, data_dir).select(
        "file_name", "txn_id", "score"
    )
    rows = scores_df.collect()
    expected_keys = query_rows(data_dir, "SELECT file_name, txn_id FROM sales")
    assert sorted(row[:2] for row in rows) == sorted(expected_keys)
    assert all(0 <= row.score < float("inf") for row in rows)


def test_rebalancing_reduces_imbalance_within_territories_with_few_moves(
    spark, data_dir
):
    territory_by_rep = dict(
        query_rows(data_dir, "SELECT rep_id, rep_tr FROM reps WHERE rep_tr NOTNULL")
    )
    accounts = queries.rebalance_accounts(spark, data_dir).collect()
    revenues = query_rows(
        data_dir, "SELECT cust, sum(amount) FROM reported_sales GROUP BY cust"
    )
    assert sorted((row.cust, row.revenue) for row in accounts) == sorted(revenues)
    moved_accounts = [row for row in accounts if row.moved]
    assert all(
        territory_by_rep[row.current_rep] == territory_by_rep[row.proposed_rep]
        for row in moved_accounts
    )
    assert 0 < len(moved_accounts) < len(accounts) / 3

    def sum_squared_loads(rep_col: str) -> int:
        loads = Counter()
        for row in accounts:
            loads[row[rep_col]] += int(row.revenue * 10_000)
        return sum(load**2 for load in loads.values())

    assert sum_squared_loads("proposed_rep") < sum_squared_loads("current_rep")


def test_rebalancing_brings_most_reps_near_target_load(spark, medium_dir):
    sql = "SELECT list(rep_id) FROM reps WHERE rep_tr NOTNULL GROUP BY rep_tr"
    territories = query_rows(medium_dir, sql)
    accounts = queries.rebalance_accounts(spark, medium_dir).collect()
    revenues_by_rep = defaultdict(list)
    for row in accounts:
        revenues_by_rep[row.proposed_rep].append(float(row.revenue))
    within_tolerance = []
    for [reps] in territories:
        loads = np.array([sum(revenues_by_rep[rep]) for rep in reps])
        max_revenues = np.array([max(revenues_by_rep[rep], default=0) for rep in reps])
        target_loads = workload.compute_target_loads(loads.sum(), max_revenues)
        within_tolerance += list(abs(loads - target_loads) <= 0.06 * target_loads)
    assert np.mean(within_tolerance) >= 0.9
    assert np.mean([row.moved for row in accounts]) <= 0.3


def test_target_loads_exclude_oversized_accounts_from_even_split():
    assert workload.compute_target_loads(130, np.array([80.0, 30, 5, 0])).tolist() == [
        80,
        30,
        10,
        10,
    ]


def test_regrouping_plans_no_moves_for_reps_within_territory_tolerance(spark):
    account_counts = {1: 192, 2: 192, 3: 192, 4: 209, 5: 205, 6: 205, 7: 205}
    accounts = [(rep, 0, 1) for rep, n in account_counts.items() for _ in range(n)] + [
        (8, 920, 10_000)
    ]
    accounts = spark.createDataFrame(
        accounts, "rep_id bigint, size_class bigint, revenue bigint"
    )
    reps_df = spark.range(1, 9).toDF("rep_id").withColumn("territory", F.lit("North"))
    team = (
        workload._build_teams(accounts, reps_df, team_size=4)
        .filter("rep_id <= 4")
        .toArrow()
    )
    assert workload._plan_moves(team, 0.05).num_rows == 0
    assert team["level"].to_pylist() == [200] * 4
    team_without_level = team.drop_columns("level").append_column("level", pa.nulls(4))
    assert workload._plan_moves(team_without_level, 0.05).num_rows > 0


def test_rebalancing_iterates_until_accounts_are_distributed_across_teams(spark):
    sales_df = make_sales_df(spark, *({"cust": f"c{n}"} for n in range(64)))
    reps_df = make_reps_df(
        spark, *({"rep_id": n, "rep_tr": "North"} for n in range(1, 9))
    )
    assignments_df = workload.propose_account_assignments(
        sales_df, reps_df, team_size=2
    )
    assert (
        format_rows(assignments_df.groupBy("proposed_rep").count(), "count")
        == ["8"] * 8
    )


def test_oversized_account_does_not_block_rebalancing(spark):
    sales_df = make_sales_df(
        spark, {"cust": "huge", "qty": 1000}, *({"cust": name} for name in "abcdef")
    )
    reps_df = make_reps_df(
        spark, *({"rep_id": n, "rep_tr": "North"} for n in (1, 2, 3, 4))
    )
    loads_df = (
        workload.propose_account_assignments(sales_df, reps_df)
        .groupBy("proposed_rep")
        .sum("revenue")
    )
    assert format_rows(loads_df) == [
        "1 10000.0000",
        "2 20.0000",
        "3 20.0000",
        "4 20.0000",
    ]
