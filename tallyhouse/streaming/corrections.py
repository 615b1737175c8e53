"""Process a stream of corrections that may contain duplicates and arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.corrections import quarantine_unusable, usable_corrections
from tallyhouse.plans.merging import BucketedTable
from tallyhouse.schemas import SALE_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming.sink import write_to_store

LATEST_CORRECTIONS = BucketedTable("deciding_corrections", SALE_KEY)
RECEIVED_CORRECTIONS = BucketedTable("received_corrections", ("correction_id",))

# Fields stored per correction. Order matters: the leading fields determine which is the latest.
_CORRECTION_FIELDS = ("issued_at", "correction_id", "kind", "txn_date", "qty", "amount")


def track_corrections(
    corrections: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each sale's latest correction into `LATEST_CORRECTIONS`; quarantine unusable ones.

    Duplicates are dropped however late they arrive. A void stays in the table as a tombstone, so
    an older put that arrives after it doesn't restore the sale.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        run_concurrently(
            draft.spark,
            lambda: _merge_corrections(draft, batch),
            lambda: quarantine_unusable(draft, batch),
        )

    return write_to_store(
        corrections, store, LATEST_CORRECTIONS.name, process_batch, every
    )


def _merge_corrections(draft: Draft, batch: DataFrame) -> None:
    valid_df = usable_corrections(batch).select(*SALE_KEY, *_CORRECTION_FIELDS)
    new_df = RECEIVED_CORRECTIONS.add_missing(draft, valid_df)
    LATEST_CORRECTIONS.merge(
        draft, new_df.withColumn("n_corrections", F.lit(1)), _get_latest_corrections
    )


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    return (
        corrections.groupBy(*SALE_KEY)
        .agg(
            F.max(F.struct(*_CORRECTION_FIELDS)).alias("last"),
            F.sum("n_corrections").alias("n_corrections"),
        )
        .select(*SALE_KEY, "last.*", "n_corrections")
    )
