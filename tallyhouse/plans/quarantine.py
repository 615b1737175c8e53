"""Reprocessing of quarantined rows after repairing their malformed dates and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup, filter_by_batch_keys
from tallyhouse.plans.loading import ingest_rows
from tallyhouse.plans.sales import REJECT_COLUMNS, ROW_ERRORS, screen
from tallyhouse.plans.upkeep import APPLIED_CORRECTIONS
from tallyhouse.quality.repairs import repaired_texts
from tallyhouse.schemas import (
    FEED_ORDER,
    REJECTED_ROWS,
    SALE_KEY,
    SALES,
    TRANSACTION_VALUES,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store


def replay_rejects(store: Store) -> DataFrame:
    """Move rejected rows that are valid after repair to the sales, unless their key conflicts.

    A key can conflict with a stored sale of any year, a correction, or an earlier line loaded in
    this run. Other rows stay in quarantine with their raw values, and no stored sale changes.

    Returns each row's `outcome` (still_bad, key_taken or loaded), with the `txn_date` and `amount`
    of the sale that is now stored under its key, if any.
    """
    with store.draft() as draft:
        rejected = draft.read(REJECTED_ROWS)
        keys = draft.read(SALES).select(*SALE_KEY)
        if APPLIED_CORRECTIONS.name in draft.tables:
            keys = keys.union(draft.read(APPLIED_CORRECTIONS.name).select(*SALE_KEY))
        conflicts = (
            filter_by_batch_keys(keys, rejected, SALE_KEY)
            .distinct()
            .withColumn("is_taken", F.lit(True))
        )

        repaired = rejected.withColumns(
            {"sent": F.struct(*REJECT_COLUMNS)} | repaired_texts()
        )
        outcome = (
            F.when(F.col("reason").isin(*ROW_ERRORS), "still_bad")
            .when(F.col("is_taken") | F.col("reason").isNotNull(), "key_taken")
            .otherwise("loaded")
        )
        validated = lookup(
            screen(repaired), conflicts, SALE_KEY, spread=["line_no"], usage=rejected
        )
        results = materialize(validated.withColumn("outcome", outcome))
        to_load = results.filter(F.col("outcome") == "loaded").select(
            *FEED_ORDER, *TRANSACTION_VALUES
        )
        if not to_load.isEmpty():
            draft.replace(
                REJECTED_ROWS,
                results.filter(F.col("outcome") != "loaded").select("sent.*"),
            )
            ingest_rows(draft, to_load)

    sales = draft.read(SALES).select(*SALE_KEY, "txn_date", "amount")
    matching_sales = filter_by_batch_keys(sales, results, SALE_KEY)
    outcomes = results.select(*FEED_ORDER, "txn_id", "outcome")
    enriched = lookup(outcomes, matching_sales, SALE_KEY, spread=["line_no"])
    return enriched.select(*outcomes.columns, "txn_date", "amount")
