"""Streaming sink that writes each micro-batch to a store exactly once."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.loading import claim_new_files
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.feeds import SPLIT_SIZE, use_small_splits
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import freed_afterwards
from tallyhouse.sources.store import Draft, Store

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def _scale_shuffle_partitions(batch_df: DataFrame) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to at least the batch's partition count.

    Spark pins the shuffle partition count when a stream first starts, so partitions would otherwise
    grow with the batch. AQE still coalesces small partitions, but only up to the feed split size,
    unless the session already sets an advisory size. The batch uses the stream's own session, so
    other jobs are unaffected.
    """
    spark = batch_df.sparkSession
    if spark.conf.get(_ADVISORY_PARTITION_SIZE_CONF, None) is None:
        spark.conf.set(_ADVISORY_PARTITION_SIZE_CONF, SPLIT_SIZE)
    original_partitions = shuffle_partitions(spark)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_CONF,
        max(original_partitions, batch_df.rdd.getNumPartitions()),
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def write_to_store(
    stream_df: DataFrame,
    store: Store,
    query_name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of a stateless stream to a draft and commits it.

    Spark may replay a batch after a failure. The batch ID is committed together with the batch's
    changes, so replays are detected and skipped. The checkpoint is kept inside the store, and a
    restarted query resumes where it stopped. Each batch releases its scratch space. Larger batches
    use more tasks rather than larger ones. To support this, `spark.sql.files.maxPartitionBytes` is
    set to a size suited to feeds unless the session already sets it.

    Args:
        query_name: identifies this query's checkpoint and progress within the store.
        every: a trigger interval such as "1 minute". If omitted, the query processes all available
            data and then stops, which suits scheduled jobs.
    """
    # File splits are planned by the reading session, before a batch reaches the stream's session.
    use_small_splits(stream_df.sparkSession)
    checkpoint_dir = Folder(store.spark, f"{store.path}/_streams/{query_name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so scope them to the query ID.
        last_batch_key = f"last batch of {query_name} {json.loads(checkpoint_dir.read_text('metadata'))['id']}"
        spark = batch_df.sparkSession
        with freed_afterwards(spark), Store(spark, store.path).draft() as draft:
            if batch_id > draft.notes.get(last_batch_key, -1):
                with _scale_shuffle_partitions(batch_df):
                    apply_batch(draft, batch_df)
                draft.notes[last_batch_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )


def write_files_to_store(
    feed: DataFrame,
    store: Store,
    query_name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run `write_to_store` on a stream of complete files, skipping files already processed."""

    def apply_to_new_files(draft: Draft, batch_df: DataFrame) -> None:
        if (
            new_rows_df := claim_new_files(
                draft, batch_df, ledger=f"{query_name}_files"
            )
        ) is not None:
            apply_batch(draft, new_rows_df)

    return write_to_store(feed, store, query_name, apply_to_new_files, every)
