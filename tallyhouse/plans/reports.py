"""Sales reports. Product facts are grouped by name, which combines a product's price points."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years, quarter_of_month
from tallyhouse.operators.ranking import number_rows
from tallyhouse.plans.dimensions import with_country
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Draft


def _total_revenue() -> Column:
    return F.sum("total_revenue").alias("total_revenue")


def year_range(facts: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest years; both null if there are no facts."""
    return facts.agg(F.min("year").alias("start_year"), F.max("year").alias("end_year"))


def latest_year(facts: DataFrame) -> DataFrame:
    """Return one row with the latest year; null if there are no facts."""
    return facts.agg(F.max("year").alias("most_recent_year"))


def top_products(facts: DataFrame, k: int = 5) -> DataFrame:
    """Rank the top `k` products by revenue, breaking ties by name."""
    top_k = (
        facts.groupBy("product_name")
        .agg(_total_revenue(), F.sum("total_units_sold").alias("total_units"))
        .orderBy(F.desc("total_revenue"), "product_name")
        .limit(k)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("total_revenue"), *top_k.columns))
    )
    return (
        top_k.agg(ranking.alias("podium"))
        .select(F.posexplode("podium").alias("index", "product"))
        .select(
            (F.col("index") + 1).alias("rank_no"),
            *(f"product.{c}" for c in top_k.columns),
        )
    )


def quarterly_revenue(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Sum revenue by product and quarter for one year, by default the latest."""
    target_year = latest_year(facts).scalar() if year is None else year
    totals = (
        facts.filter((F.col("year") == target_year) & F.col("month").isNotNull())
        .groupBy(
            "product_name", "year", quarter_of_month(F.col("month")).alias("quarter")
        )
        .agg(_total_revenue())
    )
    return number_rows(totals, ["product_name", "quarter"], "row_no").orderBy("row_no")


def country_revenue(facts: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Sum revenue by product and `country_name`, by default for the first and last years."""
    year_filter = in_years(years)
    if years is None:
        boundary_years = facts.agg(F.array(F.min("year"), F.max("year"))).scalar()
        year_filter = F.array_contains(boundary_years, F.col("year"))
    totals = (
        facts.filter(year_filter)
        .groupBy("product_name", "country_name")
        .agg(_total_revenue())
    )
    sort_keys = ["product_name", F.desc("total_revenue"), "country_name"]
    return number_rows(totals, sort_keys, "row_no").orderBy("row_no")


def write_reports(draft: Draft) -> None:
    """Run every report on the stored facts and write each, in sorted order, to `report_<name>`."""
    facts = draft.read("product_facts")
    min_year, max_year = draft.replace("report_year_range", year_range(facts)).first()

    def build_country_report() -> DataFrame:
        return country_revenue(
            with_country(facts, draft.read("country_dimension")), [min_year, max_year]
        )

    run_concurrently(
        draft.spark,
        lambda: draft.replace("report_top_products", top_products(facts)),
        lambda: draft.replace(
            "report_quarterly_revenue", quarterly_revenue(facts, max_year)
        ),
        lambda: draft.replace("report_country_revenue", build_country_report()),
    )
