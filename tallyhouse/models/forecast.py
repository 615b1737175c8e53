"""One-year-ahead forecasts of monthly units per product.

Each product's history is decomposed into a level, a linear trend, an annual harmonic and residual
seasonality. Components are shrunk according to their signal-to-noise ratio, so a best seller keeps
its full pattern while a rarely sold product gets a flat forecast.
"""

from math import tau

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.revenue import monthly_series
from tallyhouse.plans.sales import filter_purchases
from tallyhouse.schemas import REPORTING_YEARS


def forecast_monthly_demand(
    sales: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Forecast the last year in `years` from the preceding ones (at least two are required).

    Each row also includes the month's actual units and the prior year's units as a baseline.
    """
    if len(years) < 3:
        raise ValueError(
            "Telling trend from season takes at least two years of history"
        )
    training_years = years[:-1]
    is_training = F.col("year") < years[-1]
    series_window = Window.partitionBy("prod").orderBy("year", "month")
    training_units = F.when(is_training, F.col("units"))
    # Cap outliers so that one mistyped quantity cannot distort the level of a whole year.
    units_cap = 2 * F.percentile(training_units, 0.9).over(Window.partitionBy("prod"))
    series = (
        monthly_series(filter_purchases(sales), F.sum("qty"), "units", years)
        .withColumn("baseline_units", F.lag("units", 12).over(series_window))
        .withColumn("was_sold", _product_mean(training_units) > 0)
        .filter("was_sold")
        .withColumn("tamed", F.when(is_training, F.least("units", units_cap)))
        .withColumn("level", _product_mean(F.col("tamed")))
        .withColumn("relative", F.try_divide("tamed", "level") - 1)
    )
    return (
        _with_forecast(_decompose(series, training_years), training_years)
        .filter(~is_training)
        .select(
            "prod",
            "month",
            F.col("units").alias("actual_units"),
            "baseline_units",
            "forecast",
        )
        .withColumnRenamed("forecast", "forecast_units")
    )


def _product_mean(value: Column) -> Column:
    return F.avg(value).over(Window.partitionBy("prod"))


def _decompose(series: DataFrame, training_years: range) -> DataFrame:
    """Decompose `relative` units into trend, seasonality and noise.

    Adds the yearly trend (`slope`), annual harmonic (`wave`), residual seasonality (`rest`) and
    residual variance (`noise`).
    """
    n_months = 12 * len(training_years)
    time = (
        F.col("year")
        - training_years.start
        + (F.col("month") - (n_months + 1) / 2) / 12
    )
    detrended = F.col("relative") - F.col("slope") * F.col("time")
    angle = F.col("month") * tau / 12
    seasonal = F.col("season")
    harmonic = sum(
        2 * _product_mean(seasonal * basis) * basis
        for basis in (F.sin(angle), F.cos(angle))
    )
    noise_variance = (
        _product_mean(F.pow(detrended - seasonal, 2)) * n_months / (n_months - 13)
    )
    return (
        series.withColumn("time", time)
        .withColumn(
            "slope", F.regr_slope("relative", "year").over(Window.partitionBy("prod"))
        )
        .withColumn(
            "season", F.avg(detrended).over(Window.partitionBy("prod", "month"))
        )
        .withColumns({"wave": harmonic, "noise": noise_variance})
        .withColumn("rest", seasonal - F.col("wave"))
    )


def _with_forecast(components: DataFrame, training_years: range) -> DataFrame:
    n_years = len(training_years)
    noise_variance = F.col("noise")

    def shrink(component: str, noise_factor: float) -> Column:
        """Shrink a component, zeroing it unless its power is over twice that expected of noise."""
        shrinkage = F.try_divide(
            2 * noise_factor * noise_variance, _product_mean(F.pow(component, 2))
        )
        return F.col(component) * F.greatest(1 - shrinkage, F.lit(0))

    trend = 1 + shrink("slope", 1 / (n_years**3 - n_years)) * F.col("time")
    seasonal = (
        1 + shrink("wave", 2 / (12 * n_years)) + shrink("rest", 9 / (12 * n_years))
    )
    # Erratic demand is usually below its mean, so convert to the median of a gamma distribution.
    mean_to_median = F.pow(1 - noise_variance / 9, 3)
    forecast = F.col("level")
    for factor in (trend, seasonal, mean_to_median):
        forecast *= F.greatest(factor, F.lit(0))
    return components.withColumn("forecast", forecast)
