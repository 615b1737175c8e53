"""Entry points for running data quality checks on a directory of feed tables.

Checks that persist their results write them to `out_dir` and return the data read back from there.
`out_dir` defaults to a new directory under the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import in_years
from tallyhouse.plans import dimensions, facts, loading
from tallyhouse.plans.sales import clean_sales
from tallyhouse.quality import audit, constraints, deliveries, repairs
from tallyhouse.schemas import (
    FEED_ORDER,
    MALFORMED_LINES,
    REJECTED_ROWS,
    REPORTING_YEARS,
    SALE_KEY,
)
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_lines import renumber_lines
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file's sale dates before loading."""
    return constraints.validate_dates(Feeds(spark, data_dir).transactions())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every required value that is missing from the feed."""
    return constraints.find_missing_values(Feeds(spark, data_dir).transactions())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids that occur more than once in a file."""
    return constraints.repeated_transactions(Feeds(spark, data_dir).transactions())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reps who aren't on the roster and countries without a region entry."""
    feeds = Feeds(spark, data_dir)
    feed = feeds.transactions()
    roster = feeds.roster()
    return constraints.find_foreign_key_violations(
        {
            "feed_rep": (feed, "rep_id", roster),
            "feed_country": (feed, "country", feeds.regions()),
            "update_rep": (feeds.roster_updates(), "rep_id", roster),
        }
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid rows, quarantine invalid rows with a reason, and return the quarantined rows."""
    store = Store(spark, out_dir)
    loading.load_new_files(store, Feeds(spark, data_dir).transactions())
    return store.read(REJECTED_ROWS).select(*FEED_ORDER, "txn_id", "reason")


def csv_malformed_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine agency CSV lines that can't be parsed as transactions."""
    parsed = csv_files.parse_lines(renumber_lines(Feeds(spark, data_dir).csv_lines()))
    return Store(spark, out_dir).replace(
        MALFORMED_LINES, csv_files.malformed_lines(parsed)
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency file's header with the expected columns."""
    return deliveries.detect_header_drift(Feeds(spark, data_dir).csv_lines())


def check_file_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the list of expected files with what was delivered."""
    feeds = Feeds(spark, data_dir)
    return deliveries.reconcile_register(feeds.file_register(), feeds.transactions())


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were delivered again under a new name."""
    return deliveries.find_resent_files(Feeds(spark, data_dir).transactions())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each depot's reporting lag, to determine when a month can be closed."""
    feeds = Feeds(spark, data_dir)
    return deliveries.measure_arrival_lag(
        clean_sales(feeds.transactions()), feeds.file_register()
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each depot's rejected rows by reason and month, to track data quality over time."""
    feeds = Feeds(spark, data_dir)
    return deliveries.build_sender_scorecard(
        feeds.transactions(), feeds.file_register()
    )


def suggest_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for malformed dates and prices."""
    return repairs.suggested_repairs(Feeds(spark, data_dir).transactions())


def mistyped_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales in the wrong shard due to a year typo, and distinguish them from late arrivals."""
    feeds = Feeds(spark, data_dir)
    return repairs.find_mistyped_years(feeds.transactions(), feeds.file_register())


def sales_off_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales credited to reps who weren't employed on the sale date."""
    feeds = Feeds(spark, data_dir)
    sales = clean_sales(feeds.transactions())
    return audit.find_off_roster_sales(sales, feeds.roster(), feeds.roster_updates())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile rows and revenue per year across the feed, the sales and both fact tables."""
    feeds = Feeds(spark, data_dir)
    feed = feeds.transactions()
    sales = materialize(clean_sales(feed).drop("line_no", "country"))
    reporting_sales = sales.filter(in_years(REPORTING_YEARS))
    sales_with_country = dimensions.with_home_country(
        reporting_sales, dimensions.get_home_countries(feed), feed
    )
    product_facts = facts.round_revenue_to_cents(
        facts.aggregate_product_totals(sales_with_country)
    )
    rep_facts = facts.build_rep_facts(sales, dimensions.build_reps(feeds.roster()))
    return audit.reconcile(feed, sales, product_facts, rep_facts)


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue attributed to a home country that differs from the sale's country."""
    feed = Feeds(spark, data_dir).transactions()
    return audit.find_country_conflicts(
        clean_sales(feed), dimensions.get_home_countries(feed)
    )


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue that is unreported because of missing prices."""
    feed = Feeds(spark, data_dir).transactions()
    return audit.impute_missing_prices(feed, clean_sales(feed))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed in one scan, before a load."""
    return audit.profile_feed(Feeds(spark, data_dir).transactions())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of five sales per rep and year for auditors."""
    sales = clean_sales(Feeds(spark, data_dir).transactions())
    return audit.sample_per_rep(
        materialize(sales.select("rep_id", "year", *SALE_KEY, "amount"))
    )
