"""Incremental merges into a stored table without a full scan or rewrite.

Changes are unioned with the stored rows that they may affect, and the result of applying
`combine` to that union is written. Columns missing from the changes are filled with nulls.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import filter_by_batch_keys
from tallyhouse.sources.scratch import checkpoint, checkpoint_if_needed
from tallyhouse.sources.store import Draft, Snapshot

Combine = Callable[[DataFrame], DataFrame]

# Bucket count for new bucketed tables. An existing table keeps the count it was created with.
BUCKETS_SETTING = "spark.tallyhouse.keyBuckets"
DEFAULT_BUCKETS = 8


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect a column's sorted, distinct non-null values, e.g. for partition pruning."""
    return sorted(value for [value] in df.select(column).dropna().distinct().collect())


def merge_by_year(
    draft: Draft, table: str, changes: DataFrame, combine: Combine
) -> None:
    """Rewrite the year partitions that have changes. Other years are neither read nor written."""
    affected_years = []
    if table in draft.tables:
        changes = checkpoint_if_needed(changes)
        if not (affected_years := collect_distinct_values(changes, "year")):
            return
        existing = draft.read_partitions(table, affected_years)
        changes = existing.unionByName(changes, allowMissingColumns=True)
    draft.replace_partitions(table, combine(changes), "year", affected_years)


@dataclass(frozen=True)
class BucketedTable:
    """A merge-on-read table for growing data with updates spread across the key space.

    The table is hash-bucketed by key, and a batch reads only the buckets containing its keys.
    New row versions are appended and supersede older ones. A bucket is compacted to remove
    superseded rows once more than `max_appends` batches have appended to it.
    """

    name: str
    key: tuple[str, ...]
    max_appends: int = 16

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows for every key."""
        return self._current(snapshot.read(self.name)).drop("written_in", "bucket")

    def rows_for(self, draft: Draft, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. `keys` is evaluated twice."""
        buckets = collect_distinct_values(self._in_buckets(draft, keys), "bucket")
        versions = filter_by_batch_keys(
            draft.read_partitions(self.name, buckets), keys, self.key
        )
        return self._current(versions).drop("written_in", "bucket")

    def merge(self, draft: Draft, changes: DataFrame, combine: Combine) -> None:
        """Merge changes into the table. Only the affected keys are shuffled and written."""
        if self.name in draft.tables:
            changes = checkpoint_if_needed(changes)
            changes = self.rows_for(draft, changes).unionByName(
                changes, allowMissingColumns=True
            )
        self.put(draft, combine(changes))

    def add_missing(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Insert and return the distinct rows whose key is not yet in the table."""
        new_rows = checkpoint(df.distinct())
        if self.name in draft.tables:
            new_rows = checkpoint(
                new_rows.join(
                    self.rows_for(draft, new_rows), list(self.key), "left_anti"
                )
            )
        self.put(draft, new_rows)
        return new_rows

    def put(self, draft: Draft, df: DataFrame) -> None:
        """Upsert rows by key, then compact any bucket that exceeds `max_appends`."""
        versioned = self._in_buckets(draft, df).withColumn(
            "written_in", F.lit(draft.version)
        )
        draft.append(self.name, versioned.hint("rebalance", "bucket"), "bucket")
        buckets = range(self._count_buckets(draft))
        if to_compact := [
            b for b in buckets if draft.count_writes(self.name, b) > self.max_appends
        ]:
            current = self._current(draft.read_partitions(self.name, to_compact))
            draft.replace_partitions(
                self.name, current.hint("rebalance", "bucket"), "bucket", to_compact
            )

    def _count_buckets(self, draft: Draft) -> int:
        configured_buckets = int(
            draft.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        return draft.notes.setdefault(f"buckets of {self.name}", configured_buckets)

    def _in_buckets(self, draft: Draft, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self._count_buckets(draft)))
        return df.withColumn("bucket", bucket.cast("int"))

    def _current(self, versions: DataFrame) -> DataFrame:
        # Use max rather than rank, which would also sort each task's input before the shuffle. That
        # prunes few rows, since a key has few versions and they are in different files.
        latest = F.max("written_in").over(Window.partitionBy(*self.key))
        return (
            versions.withColumn("_last", latest)
            .filter("written_in = _last")
            .drop("_last")
        )
