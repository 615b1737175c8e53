"""Sales rep analytics: rep and territory performance, and commissions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years, quarter_of_date, quarters_between
from tallyhouse.functions.money import exact_sum, to_cents
from tallyhouse.operators.ranking import count_peers
from tallyhouse.plans.roster import rep_days_with_terms
from tallyhouse.schemas import REPORTING_YEARS
from tallyhouse.sources.scratch import checkpoint


def _rep_territories(reps: DataFrame) -> DataFrame:
    return reps.select("rep_id", F.col("region").alias("territory"), "hire_date")


def _year_and_quarter(date_col: str) -> list[Column]:
    return [F.year(date_col).alias("year"), quarter_of_date(date_col).alias("quarter")]


def territory_revenue(
    sales: DataFrame, roster: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate sales by quarter and the rep's territory as of the sale date (null if unknown)."""
    return (
        rep_days_with_terms(sales, roster, updates)
        .groupBy(F.col("rep_tr").alias("territory"), *_year_and_quarter("txn_date"))
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.count_distinct("rep_id").alias("n_reps"),
            exact_sum("amount").alias("revenue"),
        )
    )


def commissions(
    sales: DataFrame,
    roster: DataFrame,
    updates: DataFrame,
    years: range = REPORTING_YEARS,
) -> DataFrame:
    """Compute commission per rep and quarter using the rate in effect on each sale date.

    Sales whose rate is missing or outside 0 to 100 earn nothing and are counted in `n_unrated`.
    """
    percent = F.when(
        F.col("rep_cm").between(0, 100), F.col("rep_cm").try_cast("decimal(7,4)")
    )
    # At any higher precision, Spark would reduce the scale of the decimal product.
    earned_cents = F.coalesce(
        F.sum(F.col("amount").cast("decimal(30,4)") * percent), F.lit(0)
    )
    return (
        rep_days_with_terms(sales.filter(in_years(years)), roster, updates)
        .groupBy("rep_id", *_year_and_quarter("txn_date"))
        .agg(
            exact_sum("amount").alias("revenue"),
            to_cents(F.round(earned_cents) / 100).alias("commission"),
            F.sum(F.when(percent.isNull(), F.col("n_sales")).otherwise(0)).alias(
                "n_unrated"
            ),
        )
    )


def leaderboard(
    sales: DataFrame, reps: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Rank reps by revenue per territory and quarter, and include their previous quarter's rank.

    Ties share a rank.
    """
    quarterly = checkpoint(
        sales.filter(in_years(years))
        .groupBy("rep_id", F.trunc("txn_date", "quarter").alias("start"))
        .agg(to_cents(F.sum("amount")).alias("total_revenue"))
        .join(_rep_territories(reps).drop("hire_date"), "rep_id")
    )
    ranked = count_peers(
        quarterly, "total_revenue", ["start", "territory"], spread=["rep_id"]
    )
    rep_window = Window.partitionBy("rep_id").orderBy("start")
    is_consecutive = quarters_between("start", F.lag("start").over(rep_window)) == 1
    return ranked.withColumn("rank_no", F.col("n_higher") + 1).select(
        "rep_id",
        *_year_and_quarter("start"),
        "territory",
        "total_revenue",
        "rank_no",
        F.when(is_consecutive, F.lag("rank_no").over(rep_window)).alias(
            "previous_rank"
        ),
    )


def revenue_by_tenure(
    sales: DataFrame, reps: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Aggregate sales by territory and rep tenure in whole years.

    Tenure is -1 for sales before the hire date and null if the hire date is unknown.
    """
    tenure = F.floor(F.datediff("txn_date", "hire_date") / 365)
    tenure = F.when(tenure < 0, -1).otherwise(tenure).cast("int")
    return (
        sales.filter(in_years(years))
        .groupBy("rep_id", "txn_date")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
        .join(_rep_territories(reps), "rep_id")
        .groupBy("territory", tenure.alias("tenure_years"))
        .agg(
            F.count_distinct("rep_id").alias("n_reps"),
            F.sum("n").alias("n_sales"),
            exact_sum("amount").alias("revenue"),
        )
    )


def idle_quarters(
    sales: DataFrame, reps: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """List each rep's quarters without sales since being hired, with the last prior sale date."""
    quarter_starts = [date(year, month, 1) for year in years for month in (1, 4, 7, 10)]
    # Bucket all earlier quarters together to limit each rep's array to one date per reporting
    # quarter, plus one.
    quarter_index = F.greatest(
        quarters_between("txn_date", F.lit(quarter_starts[0])), F.lit(-1)
    )
    last_sales = (
        sales.filter(F.col("year") < years.stop)
        .groupBy("rep_id", quarter_index)
        .agg(F.max("txn_date").alias("day"))
        .groupBy("rep_id")
        .agg(F.collect_list("day").alias("days"))
    )
    quarter_start = F.col("start")
    has_sales = F.exists("days", lambda day: F.trunc(day, "quarter") == quarter_start)
    not_yet_hired = F.col("hire_date") >= F.add_months(quarter_start, 3)
    return (
        _rep_territories(reps)
        .join(last_sales, "rep_id", "left")
        .withColumn("start", F.explode(F.lit(quarter_starts)))
        .filter(~F.coalesce(has_sales | not_yet_hired, F.lit(False)))
        .select(
            "rep_id",
            *_year_and_quarter("start"),
            "territory",
            F.array_max(F.filter("days", lambda day: day < quarter_start)).alias(
                "last_sale_date"
            ),
        )
    )
