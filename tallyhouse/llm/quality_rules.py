"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules reject very short and very repetitive texts. For the rest, the statistics are
transformed to be roughly normal and scored by Mahalanobis distance from a robust estimate for
their group. No Python runs on the executors, and the texts are never grouped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.robust_covariance import (
    chi_square_quantile,
    robust_estimates,
    squared_mahalanobis_distance,
)
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
FALSE_ALARM_RATE = 1e-6

# Maps each feature expression to a lower bound on its scale. The arcsine square root transform
# stabilizes the variance of ratios, so they vary about as much near 0 as elsewhere.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "ln(n_distinct_words) / ln(n_words)": 0.03,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.25,
    "asin(sqrt(n_repeat_words / n_words))": 0.25,
}


def evaluate_documents(
    docs: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Return each row's `doc_id`, its `text_statistics`, `base_failed`, `distance` and `kept`.

    A document is kept if it passes the fixed rules and its distance is within the
    `1 - false_alarm_rate` quantile for normally distributed data. Null and empty texts fail the
    fixed rules.

    Documents are grouped by `lang` and `source`, with null treated as a regular value. Identical
    statistics are deduplicated so that copies can't bias an estimate. A group with fewer than 50
    distinct documents falls back to its language, then to the whole table. If that is also too
    small, or the fixed rules fail, `distance` is null and only those rules apply. Every row is
    returned, including those with null or duplicate ids. Other columns are ignored.
    """
    evaluated = _evaluate_quality(docs, F.struct("doc_id"), false_alarm_rate)
    return evaluated.select("doc.doc_id", *evaluated.drop("doc").columns)


def drop_outliers(
    docs: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps, with exactly the input columns."""
    return (
        _evaluate_quality(docs, F.struct("*"), false_alarm_rate)
        .filter("kept")
        .select("doc.*")
    )


def _evaluate_quality(
    docs: DataFrame, payload: Column, false_alarm_rate: float
) -> DataFrame:
    """Evaluate texts in one scan, materializing their statistics with `payload` to avoid a join."""
    origin = F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    )
    stats = materialize(
        docs.select(
            payload.alias("doc"),
            origin.alias("origin"),
            text_statistics("text").alias("counts"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    featurized = (
        stats.select("doc", "origin", "row", "counts.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn("x", F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES))))
    )
    estimates = _reference_estimates(
        featurized.filter(~F.col("base_failed")).select("origin", "x")
    )
    cutoff = chi_square_quantile(1 - false_alarm_rate, len(FEATURES)) ** 0.5
    return (
        lookup(featurized, estimates, ["origin"], spread=["row"])
        .withColumn("distance", F.sqrt(squared_mahalanobis_distance(len(FEATURES))))
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff),
        )
        .select(
            "doc",
            *stats.schema["counts"].dataType.names,
            "base_failed",
            "distance",
            "kept"
        )
    )


def _reference_estimates(vectors: DataFrame) -> DataFrame:
    """Return, for each `origin`, the estimate from its most specific group with enough data."""
    lang = F.col("origin.lang")
    source = F.col("origin.source")
    wildcard = F.lit(None).cast("string")
    fallback_order = [(lang, source), (lang, wildcard), (wildcard, wildcard)]
    group_keys = (
        F.struct(
            F.lit(level).alias("width"),
            lang_key.alias("lang"),
            source_key.alias("source"),
        )
        for level, (lang_key, source_key) in enumerate(fallback_order)
    )
    points = materialize(vectors.distinct()).withColumn(
        "group", F.explode(F.array(*group_keys))
    )
    estimates = robust_estimates(points.select("group", "x"), list(FEATURES.values()))
    memberships = points.select("origin", "group").distinct()
    candidates = lookup(memberships, estimates, ["group"], "inner", spread=["origin"])
    return first_per_key(candidates, ["origin"], ["group.width"]).drop("group")
