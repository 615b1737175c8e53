"""Streaming ingestion of transaction CSV files from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.loading import claim_new_files, record_skipped_files, ingest_rows
from tallyhouse.schemas import MALFORMED_LINES
from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_lines import with_block_metadata
from tallyhouse.sources.filesystem import to_glob_patterns, find_hidden_files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Draft, Store
from tallyhouse.streaming.sink import write_to_store


def ingest_csv_files(
    store: Store, input_dir: str, every: str | None = None
) -> StreamingQuery:
    """Watch a directory and ingest each file name once. Files must be added atomically.

    Every data line ends up in exactly one of `sales`, `superseded_sales`, `rejected_rows` and
    `malformed_lines`. Files whose names start with `_` or `.` may be incomplete. They are not
    read, but are recorded in `skipped_files` at startup and on every micro-batch.
    """

    def ingest_batch(draft: Draft, batch_df: DataFrame) -> None:
        record_skipped_files(draft, find_hidden_files(draft.spark, input_dir))
        parsed_df = claim_new_files(draft, materialize(csv_files.parse_scan(batch_df)))
        if parsed_df is not None:
            run_concurrently(
                draft.spark,
                lambda: draft.append(
                    MALFORMED_LINES, csv_files.malformed_lines(parsed_df)
                ),
                lambda: ingest_rows(draft, csv_files.get_valid_records(parsed_df)),
            )

    with store.draft() as initial_draft:
        record_skipped_files(initial_draft, find_hidden_files(store.spark, input_dir))
    lines_df = store.spark.readStream.text(
        *to_glob_patterns(store.spark, input_dir), recursiveFileLookup=True
    )
    return write_to_store(
        with_block_metadata(lines_df), store, "csv_ingest", ingest_batch, every
    )
