"""Exactly-once ingestion of source files into a store's sales table.

The `loaded_files` ledger records which run ingested each file. It is committed atomically with
the file's rows, so a file is either recorded and fully stored, or neither. Builds, loads and
streams all use this module, so all maintain the dimensions, facts and reports (see `upkeep`).
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_sum, line_total
from tallyhouse.operators.lookup import (
    fits_broadcast,
    lookup,
    split_by_bloom_filter,
    should_prefilter,
)
from tallyhouse.plans import upkeep
from tallyhouse.plans.facts import DIMENSION_IDS, id_lookup_needs_shuffle
from tallyhouse.plans.merging import collect_distinct_values
from tallyhouse.plans.sales import (
    REJECT_COLUMNS,
    SALE_COLUMNS,
    get_rejected_rows,
    screen,
    with_amount_and_year,
    with_date_and_price,
)
from tallyhouse.schemas import (
    FEED_ORDER,
    LOADED_FILES,
    REJECTED_ROWS,
    SALE_KEY,
    SALES,
    SKIPPED_FILES,
    SUPERSEDED_SALES,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import checkpoint, materialize
from tallyhouse.sources.store import Draft, Snapshot, Store
from tallyhouse.sources.writing import is_large_input


def _find_new_files(
    snapshot: Snapshot, df: DataFrame, ledger: str
) -> tuple[DataFrame | None, DataFrame]:
    """Return the names of the files not yet in the ledger, if any, and their rows."""
    files = df.select("file_name").distinct()
    if ledger not in snapshot.tables:
        return files, df
    files = checkpoint(files.join(snapshot.read(ledger), "file_name", "left"))
    is_new = F.col("run_no").isNull()
    new_files, known_files = (
        files.filter(cond).select("file_name") for cond in (is_new, ~is_new)
    )
    n_new, n_known = files.agg(F.count_if(is_new), F.count_if(~is_new)).first()
    if not n_new:
        return None, df.limit(0)
    # Prefer the smaller file list: it is more likely to be broadcast, which avoids a shuffle.
    if n_new < n_known and fits_broadcast(new_files):
        df = lookup(df, new_files, ["file_name"], "left_semi", spread=["line_no"])
    elif n_known:
        if not fits_broadcast(known_files):
            # With a Bloom filter on each list, only rows that match both filters are shuffled.
            df, _ = split_by_bloom_filter(df, new_files, ["file_name"])
        df = lookup(
            df, known_files, ["file_name"], "left_anti", spread=["line_no"], sparse=True
        )
    return new_files, df


def get_last_run(snapshot: Snapshot, ledger: str = LOADED_FILES) -> int:
    """Return the number of the last run that recorded files in the ledger, or 0 if none has."""
    return (
        snapshot.notes.get(f"runs of {ledger}", 0) if ledger in snapshot.tables else 0
    )


def claim_new_files(
    draft: Draft, df: DataFrame, ledger: str = LOADED_FILES
) -> DataFrame | None:
    """Record new files in the ledger and return their rows, or None if there are no new files.

    The first claim always returns a DataFrame, possibly empty, so that the caller's tables
    are created.
    """
    new_files, new_rows = _find_new_files(draft, df, ledger)
    if new_files is None:
        return None
    run_no = draft.notes[f"runs of {ledger}"] = get_last_run(draft, ledger) + 1
    draft.append(ledger, new_files.withColumn("run_no", F.lit(run_no)))
    return new_rows


def record_skipped_files(draft: Draft, paths: Sequence[str]) -> None:
    """Overwrite `skipped_files` with the unreadable inbox paths, if they have changed."""
    table_exists = SKIPPED_FILES in draft.tables
    recorded = (
        collect_distinct_values(draft.read(SKIPPED_FILES), "path")
        if table_exists
        else []
    )
    if sorted(paths) != recorded:
        arrow_table = pa.table({"path": pa.array(paths, pa.string())})
        draft.replace(
            SKIPPED_FILES, draft.spark.createDataFrame(arrow_table).coalesce(1)
        )


def ingest_rows(
    draft: Draft, feed: DataFrame, with_dimensions: bool = False
) -> DataFrame:
    """Append each row of the claimed files to the sales or, with a reason, to the rejected rows.

    Returns the added sales. A sale already superseded by a correction goes to `superseded_sales`
    instead, so no key is ever stored twice. `with_dimensions` makes a store with no sales yet
    start assigning surrogate keys to its products, countries and customers.
    """
    steps = [lambda: screen(feed)]
    if with_dimensions or upkeep.needs_dimensions(draft):
        steps.append(lambda: upkeep.extend_dimensions(draft, feed))
    return _write_validated_rows(draft, run_concurrently(draft.spark, *steps)[0], feed)


def _write_validated_rows(
    draft: Draft, validated: DataFrame, feed: DataFrame
) -> DataFrame:
    """Write sales and rejected rows in a single pass, producing well-sized files."""
    is_sale = F.col("reason").isNull()
    year = F.when(is_sale, F.year("txn_date"))
    df = with_amount_and_year(validated).withColumn("year", year)
    raw_columns = {
        name: F.when(~is_sale, F.col(name)) for name in ("date_text", "unitcost")
    }
    df = _without_superseded(draft, df.withColumns(raw_columns), feed)
    df = upkeep.with_stored_ids(draft, df, usage=with_date_and_price(feed))
    # The id lookup shuffle or the scan of a large feed already yields well-sized partitions.
    if upkeep.has_dimensions(draft) and id_lookup_needs_shuffle(
        feed, draft.read("customers")
    ):
        df = df.withColumn("year", year)
    elif not is_large_input(feed):
        df = df.hint("rebalance", "year")
    # Recomputing year and amount after a shuffle keeps them out of the shuffled data.
    df = df.withColumn("amount", line_total(F.col("qty"), F.col("price")))
    sale_columns = [
        name for name in (*SALE_COLUMNS, *DIMENSION_IDS) if name in df.columns
    ]
    added, _ = draft.append_or_set_aside(
        df, "year", {SALES: sale_columns, REJECTED_ROWS: REJECT_COLUMNS}
    )
    upkeep.apply_sales_changes(draft, added)
    upkeep.refresh_reports(draft)
    return added


def _without_superseded(draft: Draft, df: DataFrame, feed: DataFrame) -> DataFrame:
    if upkeep.APPLIED_CORRECTIONS.name not in draft.tables:
        return df
    keys = draft.read(upkeep.APPLIED_CORRECTIONS.name).select(*SALE_KEY)
    files = feed.select("file_name").distinct()
    corrected_keys = lookup(
        keys, files, ["file_name"], "left_semi", spread=["txn_id"]
    ).distinct()
    corrected_keys = checkpoint(corrected_keys.withColumn("is_corrected", F.lit(True)))
    if corrected_keys.isEmpty():
        return df
    flagged = materialize(
        lookup(
            df, corrected_keys, SALE_KEY, spread=["line_no"], usage=feed, sparse=True
        )
    )
    is_superseded = F.col("reason").isNull() & F.col("is_corrected").isNotNull()
    draft.append(SUPERSEDED_SALES, flagged.filter(is_superseded).select(*SALE_COLUMNS))
    return flagged.filter(~is_superseded).drop("is_corrected")


def ingest_new_files(draft: Draft, feed: DataFrame) -> None:
    """Load new files within an existing draft. See `load_new_files`."""
    if (new_rows := claim_new_files(draft, feed)) is not None:
        ingest_rows(draft, new_rows)


def load_new_files(store: Store, feed: DataFrame) -> None:
    """Load the files that no earlier run has committed, quarantining invalid rows.

    To resume after an interrupted run, pass all files again.
    """
    with store.draft() as draft:
        ingest_new_files(draft, feed)


def load_until_invalid_file(store: Store, feed: DataFrame) -> DataFrame:
    """Load new files atomically in name order, stopping before the first with an invalid row.

    All files are validated at once, which is equivalent to processing them in order. Returns the
    stored `load_log`: each file's status (loaded, failed or not_reached) and any `fault_line`.
    """
    with store.draft() as draft:
        _, new_rows = _find_new_files(draft, feed, LOADED_FILES)
        error = (
            get_rejected_rows(screen(new_rows))
            .select(*FEED_ORDER)
            .orderBy(*FEED_ORDER)
            .first()
        )
        is_before_error = F.col("file_name") < error.file_name if error else F.lit(True)
        is_failed = F.col("file_name") == error.file_name if error else F.lit(False)
        error_line = F.lit(error.line_no if error else None).cast("bigint")
        if (
            valid_rows := claim_new_files(draft, feed.filter(is_before_error))
        ) is not None:
            if upkeep.needs_dimensions(draft):
                upkeep.extend_dimensions(draft, valid_rows)
            # Every row before the first error is valid, so there is no need to revalidate.
            sales = with_date_and_price(valid_rows).withColumn(
                "reason", F.lit(None).cast("string")
            )
            _write_validated_rows(draft, sales, valid_rows)

        files = feed.select("file_name").distinct()
        status = F.when(F.col("run_no").isNotNull(), "loaded").when(is_failed, "failed")
        load_log = files.join(draft.read(LOADED_FILES), "file_name", "left").select(
            "file_name",
            status.otherwise("not_reached").alias("status"),
            F.when(is_failed, error_line).alias("fault_line"),
        )
        return draft.replace("load_log", load_log)


def rewrite_affected_years(store: Store, feed: DataFrame) -> None:
    """Ingest new files and rewrite only the year partitions in which they have sales.

    This costs more than appending, but keeps small files from accumulating with each batch.
    """
    with store.draft() as draft:
        if (new_rows := claim_new_files(draft, feed)) is None:
            return
        affected_years = collect_distinct_values(ingest_rows(draft, new_rows), "year")
        years = [year for year in affected_years if draft.count_writes(SALES, year) > 1]
        partitions = {year: draft.read_partitions(SALES, [year]) for year in years}
        # Scanning a large year packs its files into well-sized tasks without a shuffle.
        large_partitions = {
            year: df for year, df in partitions.items() if should_prefilter(df)
        }
        draft.replace_shards(SALES, large_partitions)
        if small_years := [year for year in years if year not in large_partitions]:
            rebalanced = draft.read_partitions(SALES, small_years).hint(
                "rebalance", "year"
            )
            draft.replace_partitions(SALES, rebalanced, "year", small_years)


def split_by_year(store: Store) -> None:
    """Rewrite an unpartitioned sales table in place, partitioned by year.

    Its source files are recorded in the ledger so that later loads skip them.
    """
    with store.draft() as draft:
        sales = draft.read(SALES).withColumn("year", F.year("txn_date"))
        claim_new_files(draft, sales)
        draft.replace(
            SALES,
            sales if is_large_input(sales) else sales.hint("rebalance", "year"),
            "year",
        )


def file_totals(
    snapshot: Snapshot, files: DataFrame, **tables_to_count: str
) -> DataFrame:
    """Add each file's stored totals: `n_sales`, a row count per given table, and `revenue`."""
    df = snapshot.read(SALES).select(
        "file_name", "amount", F.lit("n_sales").alias("counts")
    )
    for name, table in tables_to_count.items():
        table_rows = snapshot.read(table).select(
            "file_name", F.lit(name).alias("counts")
        )
        df = df.unionByName(table_rows, allowMissingColumns=True)
    df = df.unionByName(files.select("file_name"), allowMissingColumns=True)
    totals = df.groupBy("file_name").agg(
        *(
            F.count_if(F.col("counts") == c).alias(c)
            for c in ("n_sales", *tables_to_count)
        ),
        exact_sum("amount").alias("revenue"),
    )
    return files.join(totals, "file_name")


def growth_by_year(snapshot: Snapshot, since_run: int) -> DataFrame:
    """Return each stored year's totals and the number of sales added after `since_run`."""
    per_file = (
        snapshot.read(SALES)
        .groupBy("year", "file_name")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
        .join(snapshot.read(LOADED_FILES), "file_name", "left")
    )
    return per_file.groupBy("year").agg(
        F.sum("n").alias("n_sales"),
        F.sum(F.when(F.col("run_no") > since_run, F.col("n")).otherwise(0)).alias(
            "n_added"
        ),
        exact_sum("amount").alias("revenue"),
    )
