"""Incremental maintenance of the tables derived from a store's sales.

A store may hold only sales, or also dimensions, either fact table, and reports. Every job that adds
or removes sales calls this module within the same draft, and whichever of those tables exist are
updated incrementally. The result matches a full rebuild, except that new dimension rows are
assigned surrogate keys after the existing ones.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_sum
from tallyhouse.operators.lookup import lookup, filter_by_batch_keys
from tallyhouse.plans import dimensions, facts
from tallyhouse.plans.merging import (
    BucketedTable,
    collect_distinct_values,
    merge_by_year,
)
from tallyhouse.plans.reports import write_reports
from tallyhouse.quality.constraints import find_orphan_keys
from tallyhouse.schemas import REPORTING_YEARS, SALE_KEY, SALES, Years
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint, checkpoint_if_needed
from tallyhouse.sources.store import Draft

# The effective correction for each corrected sale, whether or not its file has arrived yet.
APPLIED_CORRECTIONS = BucketedTable("applied_corrections", SALE_KEY)

# Customers seen only in corrections so far. A later feed row may change their home country.
PROVISIONAL_CUSTOMERS = "provisional_customers"

COUNTRY_REGIONS = "country_regions"


def has_dimensions(draft: Draft) -> bool:
    """Return whether the store has product, country and customer dimensions."""
    return "customers" in draft.tables


def needs_dimensions(draft: Draft) -> bool:
    """Return whether incoming sales need dimension ids."""
    return has_dimensions(draft) or "product_facts" in draft.tables


def extend_dimensions(draft: Draft, feed: DataFrame, provisional: bool = False) -> None:
    """Assign ids to the feed's new products, countries and customers. Existing ids never change."""
    run_concurrently(
        draft.spark,
        lambda: extend_products(draft, feed),
        lambda: extend_customers(draft, feed, provisional),
    )


def extend_products(draft: Draft, feed: DataFrame) -> None:
    """Assign ids to new (name, price) pairs and append them to `products`."""
    occurrences = dimensions.first_product_occurrences(feed)
    key = ["product_name", "unit_cost"]
    new_rows, max_id = _find_new_dimension_rows(
        draft, "products", occurrences, key, "product_id"
    )
    _create_or_append(
        draft,
        "products",
        dimensions.assign_ids_by_first_seen(new_rows, "product_id", max_id),
    )


def extend_countries(draft: Draft, feed: DataFrame) -> None:
    """Assign ids to new countries and append them to `country_lookup`."""
    occurrences = dimensions.first_country_occurrences(feed)
    table = "country_lookup"
    new_rows, max_id = _find_new_dimension_rows(
        draft, table, occurrences, ["country_name"], "country_id"
    )
    _create_or_append(
        draft,
        table,
        dimensions.assign_ids_by_first_seen(new_rows, "country_id", max_id),
    )
    if "country_dimension" in draft.tables and draft.has_changed(table):
        write_country_dimension(draft)


def extend_customers(draft: Draft, feed: DataFrame, provisional: bool = False) -> None:
    """Assign ids to new customers and countries and append them to their dimensions.

    A customer's home country is set by the first delivery that contains the customer, which matches
    a full rebuild as long as deliveries arrive in file name order. Pass `provisional` for rows that
    come from corrections; these do not finalize a home country.
    """
    home_countries = dimensions.get_home_countries(feed)

    def assign_new_customer_ids() -> DataFrame:
        candidates = home_countries.withColumn("customer_name", F.col("cust"))
        new_rows, max_id = _find_new_dimension_rows(
            draft, "customers", candidates, ["customer_name"], "customer_id"
        )
        return dimensions.assign_customer_ids(new_rows, max_id)

    new_customers, _ = run_concurrently(
        draft.spark, assign_new_customer_ids, lambda: extend_countries(draft, feed)
    )
    _create_or_append(
        draft,
        "customers",
        dimensions.build_customers(new_customers, draft.read("country_lookup")),
    )
    if provisional:
        _create_or_append(
            draft,
            PROVISIONAL_CUSTOMERS,
            new_customers.select("customer_name").toDF("cust"),
        )
    elif PROVISIONAL_CUSTOMERS in draft.tables:
        pending = draft.read(PROVISIONAL_CUSTOMERS)
        confirmed = checkpoint(home_countries.join(pending, "cust"))
        if not confirmed.isEmpty():
            update_home_countries(draft, confirmed)
            draft.replace(
                PROVISIONAL_CUSTOMERS, pending.join(confirmed, "cust", "left_anti")
            )


def _find_new_dimension_rows(
    draft: Draft, table: str, candidates: DataFrame, key: Sequence[str], id_column: str
) -> tuple[DataFrame, int]:
    """Return the candidate rows missing from a dimension, and the dimension's maximum id."""
    if table not in draft.tables:
        return candidates, 0
    existing = draft.read(table)
    candidates = checkpoint(candidates)
    new_rows = candidates.join(
        filter_by_batch_keys(existing, candidates, key), list(key), "left_anti"
    )
    return new_rows, existing.agg(F.max(id_column)).first()[0] or 0


def _create_or_append(draft: Draft, table: str, df: DataFrame) -> None:
    """Create or append to a table, skipping the write if the table exists and `df` is empty."""
    if table not in draft.tables or not (df := checkpoint_if_needed(df)).isEmpty():
        draft.append(table, df)


def with_stored_ids(
    draft: Draft, sales: DataFrame, usage: DataFrame | None = None
) -> DataFrame:
    """Add dimension ids to sales, if the store has dimensions. See `lookup` for `usage`."""
    if not has_dimensions(draft):
        return sales
    return facts.with_dimension_ids(
        sales, draft.read("products"), draft.read("customers"), usage
    )


def update_home_countries(draft: Draft, home_countries: DataFrame) -> None:
    """Update provisional customers' `country_name` and reattribute their sales to that country."""
    updates = home_countries.select("cust", "country_name").toDF(
        "customer_name", "new_home"
    )
    existing = draft.read("customers", with_file=True)
    matched = lookup(existing, updates, ["customer_name"], "inner")
    old_rows = checkpoint(matched.filter(F.col("country_name") != F.col("new_home")))
    if not (files := collect_distinct_values(old_rows, "stored_in")):
        return
    new_rows = old_rows.select(
        "customer_id", "customer_name", F.col("new_home").alias("country_name")
    )
    new_rows = checkpoint(
        dimensions.build_customers(new_rows, draft.read("country_lookup"))
    )
    unchanged = draft.read_files("customers", files).join(
        new_rows, "customer_id", "left_anti"
    )
    draft.replace_files("customers", unchanged.unionByName(new_rows), files)

    if "product_facts" in draft.tables:
        # These customers have not appeared in the feed before, so all their sales are corrections.
        names = new_rows.select("customer_name").toDF("cust")
        sales = lookup(
            APPLIED_CORRECTIONS.read(draft), names, ["cust"], "inner", spread=SALE_KEY
        )
        sales = checkpoint(with_stored_ids(draft, sales))
        years = _get_table_years(draft, "product_facts")
        reversals = facts.aggregate_product_totals_by_id(
            facts.to_signed_changes(sales.limit(0), sales), old_rows, years
        )
        _merge_product_totals(
            draft,
            reversals.union(
                facts.aggregate_product_totals_by_id(sales, new_rows, years)
            ),
        )


def write_country_dimension(draft: Draft) -> DataFrame:
    """Write the country dimension, with regions where available."""
    regions = draft.read(COUNTRY_REGIONS) if COUNTRY_REGIONS in draft.tables else None
    countries = dimensions.with_regions(draft.read("country_lookup"), regions)
    return draft.replace("country_dimension", countries)


def write_product_facts(draft: Draft, years: Years) -> DataFrame:
    """Build `product_facts` from all stored sales. Later changes are applied incrementally."""
    draft.notes["years of product_facts"] = None if years is None else list(years)
    totals = facts.aggregate_product_totals_by_id(
        draft.read(SALES), draft.read("customers"), years
    )
    product_facts = facts.with_product_measures(totals, draft.read("products"))
    return draft.replace("product_facts", product_facts, "year")


def write_rep_facts(draft: Draft, years: Years) -> DataFrame:
    """Build `rep_facts` from all stored sales. Later changes are applied incrementally."""
    draft.notes["years of rep_facts"] = None if years is None else list(years)
    totals = facts.aggregate_rep_totals(draft.read(SALES), years)
    return draft.replace(
        "rep_facts", facts.with_rep_measures(totals, draft.read("reps")), "year"
    )


def write_unknown_reps(draft: Draft) -> None:
    """Write sales counts for reps not on the roster. Later changes are applied incrementally."""
    draft.replace(
        "unknown_reps",
        find_orphan_keys(draft.read(SALES), "rep_id", draft.read("reps")),
    )


def refresh_roster_dependents(draft: Draft) -> None:
    """Rebuild the tables that depend on `reps` after it has changed."""
    if "rep_facts" in draft.tables:
        write_rep_facts(draft, _get_table_years(draft, "rep_facts"))
    if "unknown_reps" in draft.tables:
        write_unknown_reps(draft)


def apply_sales_changes(
    draft: Draft, added: DataFrame, removed: DataFrame | None = None
) -> None:
    """Insert, update and delete the fact rows affected by added and removed sales."""
    changes = facts.to_signed_changes(
        added, added.limit(0) if removed is None else removed
    )
    steps: dict[str, Callable[[Draft, DataFrame], None]] = {
        "product_facts": _adjust_product_facts,
        "rep_facts": _adjust_rep_facts,
        "unknown_reps": _adjust_unknown_reps,
    }
    if pending := [
        partial(step, draft, changes) for t, step in steps.items() if t in draft.tables
    ]:
        run_concurrently(draft.spark, *pending)


def refresh_reports(draft: Draft) -> None:
    """Rebuild the reports if the store has them and the draft has changed `product_facts`."""
    if has_reports(draft) and draft.has_changed("product_facts"):
        write_reports(draft)


def has_reports(draft: Draft) -> bool:
    """Return whether the store has any sales report tables."""
    return any(table.startswith("report_") for table in draft.tables)


def _has_totals(draft: Draft, table: str) -> bool:
    """Return whether the facts were built from stored sales, not published before any existed."""
    return draft.partition_column(table) is not None


def _get_table_years(draft: Draft, table: str) -> Years:
    return draft.notes[f"years of {table}"]


def _sum_totals(
    totals: DataFrame, key: Sequence[str], *count_columns: str
) -> DataFrame:
    """Sum totals by key and drop groups with no remaining sales."""
    sums = (F.sum(name).alias(name) for name in ("n_sales", *count_columns))
    summed = totals.groupBy(*key).agg(
        *sums, exact_sum("exact_revenue").alias("exact_revenue")
    )
    return summed.filter(F.col("n_sales") > 0)


def _merge_product_totals(draft: Draft, changes: DataFrame) -> None:
    def combine(totals: DataFrame) -> DataFrame:
        summed = _sum_totals(totals, facts.PRODUCT_FACT_KEY, "total_units_sold")
        return facts.with_product_measures(summed, draft.read("products"))

    merge_by_year(draft, "product_facts", changes, combine)


def _adjust_product_facts(draft: Draft, changes: DataFrame) -> None:
    if not _has_totals(draft, "product_facts"):
        write_country_dimension(draft)
        write_product_facts(draft, REPORTING_YEARS)
        return
    years = _get_table_years(draft, "product_facts")
    _merge_product_totals(
        draft,
        facts.aggregate_product_totals_by_id(changes, draft.read("customers"), years),
    )


def _adjust_rep_facts(draft: Draft, changes: DataFrame) -> None:
    def combine(totals: DataFrame) -> DataFrame:
        return facts.with_rep_measures(
            _sum_totals(totals, facts.REP_FACT_KEY), draft.read("reps")
        )

    if not _has_totals(draft, "rep_facts"):
        write_rep_facts(draft, REPORTING_YEARS)
        return
    totals = facts.aggregate_rep_totals(changes, _get_table_years(draft, "rep_facts"))
    merge_by_year(draft, "rep_facts", totals, combine)


def _adjust_unknown_reps(draft: Draft, changes: DataFrame) -> None:
    counts = draft.read("unknown_reps").union(changes.select("rep_id", "sign"))
    counts = (
        counts.groupBy("rep_id")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows > 0")
    )
    draft.replace(
        "unknown_reps", counts.join(draft.read("reps"), "rep_id", "left_anti")
    )
