"""Entry points that run each model on a directory of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    anomalies,
    churn,
    forecast,
    networks,
    order_size,
    recommendations,
    segments,
    workload,
)
from tallyhouse.plans import dimensions
from tallyhouse.plans.sales import read_sales
from tallyhouse.sources.feeds import Feeds


def customer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster variants of a customer's name that the warehouse treats as separate customers."""
    return networks.cluster_customer_names(Feeds(spark, data_dir).transactions())


def rep_account_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of reps who share customers and therefore need joint planning."""
    return networks.find_account_networks(read_sales(spark, data_dir))


def rep_deal_size_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rep's effect on order size, controlling for product mix."""
    return order_size.fit_rep_effects(read_sales(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order size for each product."""
    return order_size.fit_price_elasticity(read_sales(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's monthly units for the last reporting year from the prior years."""
    return forecast.forecast_monthly_demand(read_sales(spark, data_dir))


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which active customers will make no purchase in the last six reporting months."""
    return churn.predict_churn_risk(read_sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by order frequency, product variety and order size."""
    return segments.segment_customers(read_sales(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each customer hasn't bought yet, for reps to offer."""
    return recommendations.recommend_products(read_sales(spark, data_dir))


def rebalance_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign customers within each territory to balance revenue across reps."""
    reps = dimensions.build_reps(Feeds(spark, data_dir).roster())
    return workload.propose_account_assignments(read_sales(spark, data_dir), reps)


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sale by how unusual its customer, product, rep, country, units and price are."""
    reps = dimensions.build_reps(Feeds(spark, data_dir).roster())
    return anomalies.compute_anomaly_scores(read_sales(spark, data_dir), reps)
