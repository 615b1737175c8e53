"""Named analytics queries that run on a directory of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, orders, products, reps, revenue, sketches
from tallyhouse.plans import dimensions
from tallyhouse.plans.facts import get_sales_with_home_country
from tallyhouse.plans.sales import read_sales
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.store import Store


def _load_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.build_reps(Feeds(spark, data_dir).roster())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue by region, country, year and quarter, with all subtotals."""
    feeds = Feeds(spark, data_dir)
    home_countries = dimensions.get_home_countries(feeds.transactions())
    return revenue.rollup(read_sales(spark, data_dir), home_countries, feeds.regions())


def country_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest year-over-year revenue growth for each product and country."""
    return revenue.growth_by_country(
        get_sales_with_home_country(Feeds(spark, data_dir).transactions())
    )


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five products by revenue for each country and year."""
    return revenue.top_products_per_country(
        get_sales_with_home_country(Feeds(spark, data_dir).transactions())
    )


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per product with running totals and prior-year revenue."""
    return revenue.monthly_trend(read_sales(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year revenue change into volume and price effects."""
    return revenue.price_volume_bridge(read_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price periods from its transactions."""
    return products.price_history(read_sales(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that customers order together on the same day."""
    return products.product_pair_affinity(read_sales(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the customer concentration of each product's yearly revenue."""
    return products.customer_concentration(read_sales(spark, data_dir))


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales whose quantity is far above the product's median."""
    return products.quantity_outliers(read_sales(spark, data_dir))


def customer_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and assign ABC classes by cumulative share."""
    return customers.abc_classes(read_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and revenue."""
    return customers.rfm_scores(read_sales(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts defined by first purchase quarter."""
    return customers.cohorts(read_sales(spark, data_dir))


def account_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer reassignments from one rep to another."""
    return customers.rep_reassignments(read_sales(spark, data_dir))


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder interval and next due date per customer and product."""
    return orders.reorder_intervals(read_sales(spark, data_dir))


def order_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a customer ordered far more of a product than their trailing mean."""
    return orders.detect_order_spikes(read_sales(spark, data_dir))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the purchase it most likely reverses."""
    return orders.match_returns_to_purchases(read_sales(spark, data_dir))


def territory_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to each rep's territory as of the sale date."""
    feeds = Feeds(spark, data_dir)
    sales = read_sales(spark, data_dir)
    return reps.territory_revenue(sales, feeds.roster(), feeds.roster_updates())


def rep_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's quarterly commission using the rate in effect on each sale date."""
    feeds = Feeds(spark, data_dir)
    sales = read_sales(spark, data_dir)
    return reps.commissions(sales, feeds.roster(), feeds.roster_updates())


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reps within each territory and quarter, and include their previous quarter's rank."""
    return reps.leaderboard(read_sales(spark, data_dir), _load_reps(spark, data_dir))


def rep_tenure_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue by territory and rep tenure in years."""
    return reps.revenue_by_tenure(
        read_sales(spark, data_dir), _load_reps(spark, data_dir)
    )


def idle_rep_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarters in which a rep had no sales, which the rep fact table omits."""
    return reps.idle_quarters(read_sales(spark, data_dir), _load_reps(spark, data_dir))


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches per product to `out_dir` and estimate active customers from them."""
    monthly = sketches.monthly_customer_sketches(read_sales(spark, data_dir))
    return sketches.active_customers(
        Store(spark, out_dir).replace("customer_sketches", monthly)
    )


def approx_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's retained, acquired and churned customers year over year."""
    return sketches.customer_retention(read_sales(spark, data_dir))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of sale amounts per country and year."""
    return sketches.sale_quantiles(read_sales(spark, data_dir))


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer and product pairs with a large share of all transactions."""
    return sketches.heavy_hitters(read_sales(spark, data_dir))
