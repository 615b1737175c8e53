"""The sales table and the two fact tables that aggregate it.

*Totals* are exact, additive aggregates, which is what incremental jobs store. *Facts* are totals
rounded once to cents for downstream consumers. A period without sales has no row.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years, quarter_of_date
from tallyhouse.functions.money import divide_to_cents, exact_sum, to_cents
from tallyhouse.functions.names import full_name
from tallyhouse.operators.lookup import (
    fits_broadcast,
    lookup,
    lookup_packed_id,
    select_hot_key_rows,
    should_prefilter,
)
from tallyhouse.plans.dimensions import (
    get_home_countries,
    with_country,
    with_home_country,
)
from tallyhouse.plans.sales import clean_sales
from tallyhouse.schemas import EXACT_MONEY, REPORTING_YEARS, SALE_KEY, Years
from tallyhouse.sources.store import Snapshot

NAMED_PRODUCT_KEY = ("product_name", "unit_cost", "country_name", "year", "month")
PRODUCT_FACT_KEY = ("product_id", "country_id", "month", "year")
REP_FACT_KEY = ("rep_id", "quarter", "year")
DIMENSION_IDS = ("product_id", "customer_id")

# The public columns of each fact table, and the extra totals stored for incremental updates.
PRODUCT_FACT_COLUMNS = (
    *("product_id", "product_name", "country_id", "month", "year"),
    *("total_revenue", "total_units_sold"),
)
REP_FACT_COLUMNS = (
    "rep_id",
    "rep_name",
    "quarter",
    "year",
    "total_revenue",
    "avg_amount_per_sale",
)
TOTALS = ("n_sales", "exact_revenue")


def with_warehouse_column_names(sales: DataFrame) -> DataFrame:
    """Rename the columns of clean sales to match the warehouse schema."""
    return sales.withColumnsRenamed(
        {
            "txn_id": "sale_id",
            "cust": "customer_name",
            "prod": "product_name",
            "price": "unit_cost",
            "qty": "quantity",
            "amount": "total_cost",
        }
    )


def with_dimension_ids(
    df: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Add `product_id` and `customer_id` to sales or validated rows; null where unmatched.

    Products are joined on name and price, since joining on name alone would duplicate the sales
    of a product with two prices. See `lookup` for `usage`.
    """
    product_ids = products.select(
        "product_id",
        F.col("product_name").alias("prod"),
        F.col("unit_cost").alias("price"),
    )
    join_ids = partial(lookup, spread=[*SALE_KEY, "line_no"], usage=usage)
    joined = join_ids(df, product_ids, ["prod", "price"])
    customer_ids = _customer_ids(customers)
    if id_lookup_needs_shuffle(usage or df, customers) and fits_broadcast(product_ids):
        # Broadcast the most frequent customers so that their rows avoid the shuffle.
        hot_customers = F.broadcast(
            select_hot_key_rows(customer_ids, usage or df, ["cust"])
        )
        cold_rows = joined.join(hot_customers, "cust", "left_anti")
        # Null out name and price to shrink the shuffle, then restore them from the product id.
        dim_cols = {"prod": "product_name", "price": "unit_cost"}
        has_no_id = F.isnull("product_id")
        cold_rows = cold_rows.withColumns(
            {c: F.when(has_no_id, F.col(c)) for c in dim_cols}
        )
        cold_rows = join_ids(cold_rows, customer_ids, ["cust"], wide=True)
        product_attrs = F.broadcast(products.select("product_id", *dim_cols.values()))
        cold_rows = cold_rows.join(product_attrs, "product_id", "left")
        cold_rows = cold_rows.withColumns(
            {c: F.coalesce(c, dim_cols[c]) for c in dim_cols}
        )
        joined = joined.join(hot_customers, "cust").unionByName(
            cold_rows, allowMissingColumns=True
        )
    else:
        joined = join_ids(joined, customer_ids, ["cust"])
    return joined.select(*df.columns, *DIMENSION_IDS)


def id_lookup_needs_shuffle(df: DataFrame, customers: DataFrame) -> bool:
    """Return whether the input is large and the customer id table is too big to broadcast."""
    return should_prefilter(df) and not fits_broadcast(_customer_ids(customers))


def _customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.col("customer_name").alias("cust"))


def normalize_sales(stored_sales: DataFrame) -> DataFrame:
    """Return warehouse sales in normalized form, with dimension ids instead of names."""
    return with_warehouse_column_names(stored_sales).select(
        "file_name",
        "sale_id",
        "txn_date",
        "year",
        "product_id",
        "rep_id",
        "customer_id",
        "quantity",
        "total_cost",
    )


def to_signed_changes(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Union added and removed sales as signed rows that sum to the net change in totals."""
    reversal = {
        "sign": F.lit(-1),
        "qty": -F.col("qty").cast("bigint"),
        "amount": -F.col("amount"),
    }
    inserts = added.withColumn("sign", F.lit(1))
    retractions = removed.withColumns(reversal)
    return inserts.unionByName(retractions, allowMissingColumns=True)


def _n_sales(sales: DataFrame) -> Column:
    return (F.sum("sign") if "sign" in sales.columns else F.count("*")).alias("n_sales")


def _month() -> Column:
    return F.month("txn_date").alias("month")


def round_revenue_to_cents(totals: DataFrame) -> DataFrame:
    """Convert product totals to facts by rounding `total_revenue` to cents."""
    return totals.withColumn("total_revenue", to_cents(F.col("total_revenue")))


def aggregate_product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales enriched with a home country by product name, price, country and month."""
    # Price is constant within a group, so sum integer units to avoid per-row decimal arithmetic.
    revenue = F.sum("quantity") * F.col("unit_cost")
    grouped = with_warehouse_column_names(sales).groupBy(
        *NAMED_PRODUCT_KEY[:4], _month()
    )
    return grouped.agg(
        revenue.cast(EXACT_MONEY).alias("total_revenue"),
        F.sum("quantity").alias("total_units_sold"),
    )


def get_sales_with_home_country(
    feed: DataFrame, years: Years = REPORTING_YEARS
) -> DataFrame:
    """Return the feed's sales for the given years, each with its customer's home country."""
    return with_home_country(
        clean_sales(feed).filter(in_years(years)), get_home_countries(feed), feed
    )


def build_named_product_facts(
    feed: DataFrame, years: Years = REPORTING_YEARS
) -> DataFrame:
    """Build product facts directly from the feed, using natural keys instead of surrogate keys."""
    return round_revenue_to_cents(
        aggregate_product_totals(get_sales_with_home_country(feed, years))
    )


def years_with_facts(feed: DataFrame, years: Years = REPORTING_YEARS) -> DataFrame:
    """Return the years with product facts. Every sale is in a fact, so no totals are computed."""
    return clean_sales(feed).filter(in_years(years)).select("year").distinct()


def with_ids(
    named_facts: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Convert product facts keyed by name to star schema facts keyed by dimension ids."""
    joined = named_facts.join(products, ["product_name", "unit_cost"])
    return with_country(joined, countries, "country_name").select(*PRODUCT_FACT_COLUMNS)


def read_labelled_product_facts(snapshot: Snapshot, *extra_columns: str) -> DataFrame:
    """Read the star schema's product facts, enriched with price, country and region."""
    prices = snapshot.read("products").select("product_id", "unit_cost")
    facts_with_price = snapshot.read("product_facts").join(prices, "product_id")
    return with_country(facts_with_price, snapshot.read("country_dimension")).select(
        *NAMED_PRODUCT_KEY,
        "region",
        "total_revenue",
        "total_units_sold",
        *extra_columns
    )


def aggregate_product_totals_by_id(
    sales: DataFrame, customers: DataFrame, years: Years = REPORTING_YEARS
) -> DataFrame:
    """Aggregate sales or signed changes with dimension ids by product, home country and month."""
    filtered = sales.filter(in_years(years))
    enriched = lookup_packed_id(
        filtered, customers, "customer_id", "country_id", spread=SALE_KEY
    )
    return enriched.groupBy("product_id", "country_id", _month(), "year").agg(
        _n_sales(sales),
        exact_sum("amount").alias("exact_revenue"),
        F.sum("qty").alias("total_units_sold"),
    )


def with_product_measures(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product name and the revenue rounded to cents to product totals keyed by id."""
    joined = totals.join(products.select("product_id", "product_name"), "product_id")
    facts = joined.withColumn("total_revenue", to_cents(F.col("exact_revenue")))
    return facts.select(*PRODUCT_FACT_COLUMNS, *TOTALS)


def aggregate_rep_totals(sales: DataFrame, years: Years = REPORTING_YEARS) -> DataFrame:
    """Count and sum sales or signed changes by rep and quarter."""
    return (
        sales.filter(in_years(years))
        .groupBy("rep_id", quarter_of_date("txn_date").alias("quarter"), "year")
        .agg(_n_sales(sales), exact_sum("amount").alias("exact_revenue"))
    )


def with_rep_measures(totals: DataFrame, reps: DataFrame) -> DataFrame:
    """Add the rep name, revenue and average sale amount to rep totals, dropping unknown reps."""
    rep_names = reps.select(
        "rep_id", full_name("first_name", "last_name").alias("rep_name")
    )
    measures = {
        "total_revenue": to_cents(F.col("exact_revenue")),
        "avg_amount_per_sale": divide_to_cents(
            F.col("exact_revenue"), F.col("n_sales")
        ),
    }
    return (
        totals.join(rep_names, "rep_id")
        .withColumns(measures)
        .select(*REP_FACT_COLUMNS, *TOTALS)
    )


def build_rep_facts(
    sales: DataFrame, reps: DataFrame, years: Years = REPORTING_YEARS
) -> DataFrame:
    """Return each known rep's quarterly revenue and average amount per sale (not per unit)."""
    return with_rep_measures(aggregate_rep_totals(sales, years), reps).drop(*TOTALS)


def union_fact_tables(snapshot: Snapshot) -> DataFrame:
    """Union both fact tables, with common `fact`, `year` and `period_no` (month or quarter)."""
    by_product = read_labelled_product_facts(snapshot).withColumnRenamed(
        "month", "period_no"
    )
    by_rep = snapshot.read("rep_facts").drop(*TOTALS)
    by_rep = by_rep.withColumn("period_no", F.substring("quarter", 2, 1).cast("int"))
    return by_product.withColumn("fact", F.lit("product")).unionByName(
        by_rep.withColumn("fact", F.lit("rep")), allowMissingColumns=True
    )
