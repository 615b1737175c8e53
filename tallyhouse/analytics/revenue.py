"""Revenue analytics by geography and time period.

`sales_with_country` arguments must include the customer's home country as `country_name`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years, quarter_of_date
from tallyhouse.functions.money import divide_to_cents, exact_sum, share_of
from tallyhouse.operators.ranking import top_k_per_key
from tallyhouse.plans.dimensions import with_regions
from tallyhouse.schemas import EXACT_MONEY, REPORTING_YEARS
from tallyhouse.sources.scratch import checkpoint


def rollup(
    sales: DataFrame,
    home_countries: DataFrame,
    regions: DataFrame,
    years: range = REPORTING_YEARS,
) -> DataFrame:
    """Roll up sales by region, home country, year and quarter (`depth` 4) to a grand total (0).

    Each customer has one home country, so counting them in their first quarter of each year and
    their first quarter overall makes the distinct counts additive. This avoids replicating the
    sales rows for each rollup level.
    """
    prev_year = F.lag("year").over(
        Window.partitionBy("cust").orderBy("year", "quarter")
    )
    quarterly = (
        sales.filter(in_years(years))
        .groupBy("cust", "year", quarter_of_date("txn_date").alias("quarter"))
        .agg(
            F.count("*").alias("n"),
            F.sum("qty").alias("qty"),
            F.sum("amount").alias("amount"),
        )
        .withColumn("year_before", prev_year)
        .join(home_countries, "cust")
        .groupBy("country_name", "year", "quarter")
        .agg(
            *(F.sum(measure).alias(measure) for measure in ("n", "qty", "amount")),
            F.count("*").alias("in_quarter"),
            F.count_if(~F.col("year_before").eqNullSafe(F.col("year"))).alias(
                "new_in_year"
            ),
            F.count_if(F.col("year_before").isNull()).alias("new"),
        )
    )
    levels = ["region", "country_name", "year", "quarter"]
    depth = len(levels) - F.bit_count(F.grouping_id())
    n_customers = (
        F.when(F.grouping("quarter") == 0, F.sum("in_quarter"))
        .when(F.grouping("year") == 0, F.sum("new_in_year"))
        .otherwise(F.sum("new"))
    )
    return (
        with_regions(quarterly, regions)
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.sum("n").alias("n_sales"),
            n_customers.alias("n_customers"),
            F.sum("qty").alias("units"),
            exact_sum("amount").alias("revenue"),
        )
        .select("depth", *levels, "n_sales", "n_customers", "units", "revenue")
    )


def growth_by_country(sales_with_country: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth per product and country for the latest year."""
    yearly = checkpoint(
        sales_with_country.groupBy("prod", "country_name", "year").agg(
            F.sum("amount").alias("amount")
        )
    )
    latest_year = yearly.agg(F.max("year")).scalar()

    def sum_revenue(years_back: int) -> Column:
        return exact_sum(F.when(F.col("years_back") == years_back, F.col("amount")))

    return (
        yearly.withColumns(
            {"years_back": latest_year - F.col("year"), "year": latest_year}
        )
        .filter(F.col("years_back") <= 1)
        .groupBy("prod", "country_name", "year")
        .agg(
            sum_revenue(0).alias("revenue"),
            sum_revenue(1).alias("revenue_before"),
            share_of(sum_revenue(0) - sum_revenue(1), sum_revenue(1)).alias("growth"),
        )
    )


def top_products_per_country(sales_with_country: DataFrame, k: int = 5) -> DataFrame:
    """Rank the top `k` products by revenue per country and year, with their revenue share."""
    group_keys = ["country_name", "year"]
    products = checkpoint(
        sales_with_country.groupBy(*group_keys, "prod").agg(
            exact_sum("amount").alias("revenue"), F.sum("qty").alias("units")
        )
    )
    totals = products.groupBy(*group_keys).agg(F.sum("revenue").alias("total"))
    share = share_of(F.col("revenue"), F.col("total")).alias("share")
    return (
        top_k_per_key(products, group_keys, [F.desc("revenue"), "prod"], k, "rank_no")
        .join(totals, group_keys)
        .select(*group_keys, "rank_no", "prod", "revenue", "units", share)
    )


def monthly_series(
    sales: DataFrame, agg_expr: Column, output_col: str, years: range
) -> DataFrame:
    """Build a monthly series for each product sold in `years`, filling missing months with 0."""
    month_index = (F.col("year") - years.start) * 12 + F.month("txn_date") - 1
    index = F.col("index")
    return (
        sales.filter(in_years(years))
        .groupBy("prod", month_index.alias("index"))
        .agg(agg_expr.alias("total"))
        .groupBy("prod")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("index", "total"))).alias(
                "totals"
            )
        )
        .withColumn(
            "index", F.explode(F.sequence(F.lit(0), F.lit(12 * len(years) - 1)))
        )
        .select(
            "prod",
            (F.floor(index / 12) + years.start).cast("int").alias("year"),
            (index % 12 + 1).alias("month"),
            F.coalesce(F.try_element_at("totals", index), F.lit(0)).alias(output_col),
        )
    )


def monthly_trend(sales: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Return monthly product revenue with year-to-date, trailing 12-month and year-ago values."""
    product_window = Window.partitionBy("prod").orderBy("year", "month")
    ttm_window = product_window.rowsBetween(-11, Window.currentRow)
    ytd_window = Window.partitionBy("prod", "year").orderBy("month")
    return monthly_series(sales, exact_sum("amount"), "revenue", years).select(
        "*",
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
        F.when(
            F.count("*").over(ttm_window) == 12, F.sum("revenue").over(ttm_window)
        ).alias("trailing_12"),
        F.lag("revenue", 12).over(product_window).alias("year_ago"),
    )


def price_volume_bridge(sales: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Decompose each product's year-over-year revenue change into volume and price effects.

    The volume effect is the change in units times the prior year's mean price. The price effect
    is the residual, so the two sum exactly to the revenue change.
    """
    prev_totals = F.lag(F.struct("year", "units", "revenue"))
    units_delta = F.col("units") - F.col("before.units")
    volume_effect = divide_to_cents(
        units_delta * F.col("before.revenue"), F.col("before.units")
    )
    price_effect = F.col("revenue") - F.col("before.revenue") - volume_effect
    return (
        sales.filter(in_years(years))
        .groupBy("prod", "year")
        .agg(F.sum("qty").alias("units"), exact_sum("amount").alias("revenue"))
        .filter(F.col("units") > 0)
        .withColumn(
            "before", prev_totals.over(Window.partitionBy("prod").orderBy("year"))
        )
        .filter(F.col("before.year") == F.col("year") - 1)
        .select(
            "prod",
            "year",
            F.col("before.units").alias("units_before"),
            "units",
            F.col("before.revenue").alias("revenue_before"),
            "revenue",
            volume_effect.alias("volume_effect"),
            price_effect.cast(EXACT_MONEY).alias("price_effect"),
        )
    )
