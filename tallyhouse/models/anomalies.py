"""Anomaly scoring for sales, so that the most unusual ones can be reviewed first.

Each of six signals is scored on a natural-log scale, where 0 is typical and 4.6 means a hundred
times less likely than typical:

* rep, country, product: how rare the value is relative to the customer's usual values;
* quantity, price: how far the value deviates from other sales of the same product and year;
* roster: the rep is unknown, or the sale predates their hire date.
"""

from functools import partial
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.medians import weighted_medians
from tallyhouse.schemas import SALE_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint, materialize

SIGNALS = ("rep", "country", "product", "quantity", "price", "roster")

_CATEGORICAL_SIGNALS = {"rep": "rep_id", "country": "country", "product": "prod"}
_COMBINATION_KEY = ("cust", *_CATEGORICAL_SIGNALS.values())
_PEER_GROUP_KEY = ("prod", "year")

# Floor the scale at about 5%; otherwise a product's only discount would get an unbounded score.
_MIN_SCALE = 0.05

# Converts the median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_SCALE_FACTOR = 1.4826

_OFF_ROSTER_SCORE = log(100)


def compute_anomaly_scores(
    sales: DataFrame, reps: DataFrame, sales_per_window: int = 100_000
) -> DataFrame:
    """Return each sale's six signal scores, their sum (`score`) and the top signal (`main_reason`).

    Customers with more than `sales_per_window` sales are split across tasks to avoid skew. This
    does not affect the scores.
    """
    sale_columns = [*SALE_KEY, "txn_date", *_COMBINATION_KEY, "qty", "price"]
    sales = materialize(sales.select(*sale_columns, "year"))
    with_categorical, peer_stats, off_roster_reps = run_concurrently(
        sales.sparkSession,
        lambda: _with_categorical_scores(sales, sales_per_window),
        lambda: checkpoint(_compute_peer_stats(sales)),
        lambda: checkpoint(_find_off_roster_reps(sales, reps)),
    )
    with_peer_stats = lookup(
        with_categorical, peer_stats, _PEER_GROUP_KEY, spread=SALE_KEY, usage=sales
    )
    with_numeric = with_peer_stats.withColumns(_numeric_outlier_scores())
    is_off_roster = F.col("is_unknown") | (F.col("txn_date") < F.col("hire_date"))
    scored = lookup(
        with_numeric, off_roster_reps, ["rep_id"], spread=SALE_KEY, usage=sales
    ).withColumn(
        "roster_surprise", F.when(is_off_roster, _OFF_ROSTER_SCORE).otherwise(0.0)
    )

    signal_scores = [F.col(f"{signal}_surprise") for signal in SIGNALS]
    top_signal_index = F.array_position(
        F.array(signal_scores), F.greatest(*signal_scores)
    ).cast("int")
    return scored.select(
        *sale_columns,
        *signal_scores,
        sum(signal_scores).alias("score"),
        F.element_at(F.lit(list(SIGNALS)), top_signal_index).alias("main_reason"),
    )


def _find_off_roster_reps(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Return the reps who are missing from the roster or have a sale before their hire date."""
    hire_dates = reps.select("rep_id", "hire_date", F.lit(False).alias("is_unknown"))
    return (
        sales.groupBy("rep_id")
        .agg(F.min("txn_date").alias("first_sale"))
        .join(hire_dates, "rep_id", "left")
        .fillna({"is_unknown": True})
        .filter(F.col("is_unknown") | (F.col("first_sale") < F.col("hire_date")))
        .drop("first_sale")
    )


def _with_categorical_scores(sales: DataFrame, sales_per_window: int) -> DataFrame:
    """Score each sale's rep, country and product against the customer's other sales.

    Most customers have nearly as many distinct combinations as sales, so pre-aggregating would save
    nothing. Their sales are shuffled once and counted with window functions. Only high-volume
    customers are pre-aggregated.
    """
    counts = sales.groupBy("cust").count()
    hot_keys = checkpoint(
        counts.filter(F.col("count") > sales_per_window).select("cust")
    )
    if hot_keys.isEmpty():
        return _score_with_windows(sales)
    hot_key_sales = lookup(sales, hot_keys, ["cust"], "left_semi", spread=SALE_KEY)
    other_sales = lookup(sales, hot_keys, ["cust"], "left_anti", spread=SALE_KEY)
    scored = lookup(
        hot_key_sales,
        _score_combinations(hot_key_sales),
        _COMBINATION_KEY,
        spread=SALE_KEY,
    )
    return _score_with_windows(other_sales).unionByName(scored)


def _score_with_windows(sales: DataFrame) -> DataFrame:
    # Put a hash first in the partition key so that sorts compare integers instead of long names.
    with_counts = sales.repartition("cust").withColumn("_hash", F.xxhash64("cust"))
    signal_scores = {}
    for signal, column in _CATEGORICAL_SIGNALS.items():
        value_window = Window.partitionBy("_hash", "cust", column)
        with_counts = with_counts.withColumn(
            f"n_{signal}", F.count("*").over(value_window)
        )
        n = F.col(f"n_{signal}")
        mean_count = F.avg(n).over(Window.partitionBy("_hash", "cust"))
        signal_scores[f"{signal}_surprise"] = F.greatest(
            F.log(mean_count / n), F.lit(0.0)
        )
    return with_counts.withColumns(signal_scores).select(*sales.columns, *signal_scores)


def _score_combinations(sales: DataFrame) -> DataFrame:
    """Score each distinct (customer, rep, country, product), so the sales need only one join."""
    counts = checkpoint(sales.groupBy(*_COMBINATION_KEY).agg(F.count("*").alias("n")))
    rare_value_dfs = run_concurrently(
        sales.sparkSession,
        *(
            partial(_find_rare_customer_values, counts, signal)
            for signal in _CATEGORICAL_SIGNALS
        ),
    )
    combinations = counts.drop("n")
    for rare_values, column in zip(rare_value_dfs, _CATEGORICAL_SIGNALS.values()):
        combinations = lookup(
            combinations,
            rare_values,
            ["cust", column],
            spread=_COMBINATION_KEY,
            usage=counts,
        )
    return combinations.fillna(
        {f"{signal}_surprise": 0.0 for signal in _CATEGORICAL_SIGNALS}
    )


def _find_rare_customer_values(combination_counts: DataFrame, signal: str) -> DataFrame:
    """Find and score values that are less frequent than the customer's sales-weighted average."""
    column = _CATEGORICAL_SIGNALS[signal]
    counts = checkpoint(
        combination_counts.groupBy("cust", column).agg(F.sum("n").alias("n"))
    )
    mean_counts = counts.groupBy("cust").agg(
        (F.sum(F.pow("n", 2)) / F.sum("n")).alias("typical")
    )
    return (
        lookup(counts, mean_counts, ["cust"], "inner", spread=[column])
        .filter(F.col("n") < F.col("typical"))
        .select(
            "cust",
            column,
            F.log(F.col("typical") / F.col("n")).alias(f"{signal}_surprise"),
        )
    )


def _log_scaled_measures() -> dict[str, Column]:
    """Return log-like transforms of quantity and price that accept zero and negative values."""
    return {
        "quantity": F.log1p(F.abs(F.col("qty").cast("double"))),
        "price": F.asinh(F.col("price").cast("double") * 10_000),
    }


def _compute_peer_stats(sales: DataFrame) -> DataFrame:
    """Compute the median (`norm`) and scaled MAD (`spread`) of both measures per product and year.

    Robust statistics are used because the outliers being detected would inflate a mean and a
    standard deviation.
    """
    measures = _log_scaled_measures()
    peer_keys = list(_PEER_GROUP_KEY)
    group_keys = [*_PEER_GROUP_KEY, "signal"]
    unpivoted = sales.withColumns(measures).unpivot(
        peer_keys, list(measures), "signal", "size"
    )
    counts = checkpoint(unpivoted.groupBy(*group_keys, "size").count())
    medians = checkpoint(weighted_medians(counts, group_keys, "size", "count", "norm"))
    deviations = lookup(counts, medians, group_keys, "inner", spread=["size"])
    abs_deviation = F.abs(F.col("size") - F.col("norm"))
    deviations = deviations.withColumn("offset", _MAD_SCALE_FACTOR * abs_deviation)
    return (
        weighted_medians(deviations, [*group_keys, "norm"], "offset", "count", "spread")
        .groupBy(*peer_keys)
        .pivot("signal", list(measures))
        .agg(F.first("norm").alias("norm"), F.first("spread").alias("spread"))
    )


def _numeric_outlier_scores() -> dict[str, Column]:
    return {
        f"{signal}_surprise": _student_t_score(
            measure - F.col(f"{signal}_norm"), F.col(f"{signal}_spread")
        )
        for signal, measure in _log_scaled_measures().items()
    }


def _student_t_score(deviation: Column, spread: Column) -> Column:
    """Return the drop in log density from the mode of a Student's t with 4 degrees of freedom."""
    z_score = deviation / F.greatest(spread, F.lit(_MIN_SCALE))
    return 2.5 * F.log1p(z_score * z_score / 4)
