"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place exposes partially written tables, and new dimensions alongside old
facts. Instead, every write goes to a new folder, and a manifest lists each version's folders:

    sales/write=000001-9f2c41d0/year=2022/part-....parquet
    sales/write=000002-57be03aa/year=2023/part-....parquet
    _versions/000000000002.json

Output of an interrupted job is in no manifest and is never read. Nothing is deleted here;
`Store.unused_folders` lists the folders that a retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import ConcurrentWriteError, MissingTableError
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.writing import write_table

_VERSIONS_FOLDER = "_versions"
_NULL_PARTITION = "=__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_WRITES = 16


class Snapshot:
    """The tables of a store as of one version. Later versions don't affect it."""

    def __init__(self, spark: SparkSession, root: Folder):
        self.spark = spark
        self._root = root
        manifest = {"version": 0, "tables": {}, "notes": {}}
        if manifest_files := root.list(_VERSIONS_FOLDER):
            manifest = json.loads(
                root.read_text(f"{_VERSIONS_FOLDER}/{manifest_files[-1]}")
            )
        self.version: int = manifest["version"]
        self.notes: dict = manifest["notes"]
        self._tables: dict[str, dict] = manifest["tables"]

    @property
    def tables(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return the folders that hold a table's files, for external readers.

        For a partially replaced folder, the remaining files are listed instead.
        """
        return [
            f"{self._root.path}/{table}/{folder}"
            for folder in self._entry(table)["folders"]
        ]

    def partition_column(self, table: str) -> str | None:
        """Return the table's partition column, or None if it is unpartitioned."""
        return self._entry(table)["partition_by"]

    def read(self, table: str, with_file: bool = False) -> DataFrame:
        """Read a table as a single scan that supports partition pruning.

        `with_file` adds a `stored_in` column with each row's file path.
        """
        return self._scan(table, self._entry(table)["folders"], with_file)

    def read_partitions(self, table: str, values: Iterable[int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._scan(table, self._in_partitions(table, values))

    def read_files(self, table: str, files: Iterable[str]) -> DataFrame:
        """Read specific files of a table, identified by their `stored_in` paths."""
        return self._scan(table, [*map(_table_relative_path, files)])

    def count_writes(self, table: str, value: int) -> int:
        """Count the writes that contribute data to a partition."""
        return len(
            {folder.partition("/")[0] for folder in self._in_partitions(table, [value])}
        )

    def _in_partitions(self, table: str, values: Iterable[int]) -> list[str]:
        names = {f"{self.partition_column(table)}={value}" for value in values}
        return [
            path for path in self._entry(table)["folders"] if names & {*path.split("/")}
        ]

    def _scan(
        self, table: str, folders: list[str], with_file: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        base_path = f"{self._root.path}/{table}"
        if not folders:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            columns += [F.lit("").alias("stored_in")] * with_file
            return self.spark.range(0).select(columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        columns = (
            schema.names + [F.col("_metadata.file_path").alias("stored_in")] * with_file
        )
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            columns
        )

    def _entry(self, table: str) -> dict:
        if table not in self._tables:
            raise MissingTableError(
                f"{self._root.path} has no {table!r}, only {self.tables}"
            )
        return self._tables[table]


class Draft(Snapshot):
    """The uncommitted next version of a store. Its writes are visible only to it until `publish`.

    As a context manager, it publishes when the block exits without an error.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        super().__init__(spark, root)
        self.version += 1
        self._unchanged = self._state()

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored table."""
        self._write(table, df, partition_by, kept=[])
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append `df` to the table, creating the table if it doesn't exist."""
        self._write(table, df, partition_by, self._matching(table, df, partition_by))

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, values: Iterable[int]
    ) -> None:
        """Overwrite the given partitions with `df`, keeping all other partitions."""
        folders = self._matching(table, df, partition_by)
        replaced = self._in_partitions(table, values) if folders else []
        self._write(table, df, partition_by, [f for f in folders if f not in replaced])

    def replace_shards(self, table: str, partitions: Mapping[int, DataFrame]) -> None:
        """Overwrite partitions with one DataFrame each, avoiding a sort by partition column."""
        column = self.partition_column(table)
        write_dir = self._new_write()
        new_folders = [f"{write_dir}/{column}={value}" for value in partitions]
        jobs = []
        for folder, df in zip(new_folders, partitions.values()):
            self._matching(table, df, column)
            path = f"{self._root.path}/{table}/{folder}"
            jobs.append(partial(write_table, df.drop(column), path))
        for start in range(0, len(jobs), _MAX_CONCURRENT_WRITES):
            run_concurrently(self.spark, *jobs[start : start + _MAX_CONCURRENT_WRITES])
        replaced = self._in_partitions(table, partitions)
        kept = [
            folder for folder in self._entry(table)["folders"] if folder not in replaced
        ]
        self._tables[table] = self._entry(table) | {"folders": kept + new_folders}

    def replace_files(self, table: str, df: DataFrame, files: Iterable[str]) -> None:
        """Replace the files at the given `stored_in` paths with `df`, keeping all other files."""
        replaced = set(map(_table_relative_path, files))
        affected_folders, current_paths = {
            file.rpartition("/")[0] for file in replaced
        }, []
        for path in self._matching(table, df, self.partition_column(table)):
            names = (
                self._root.list(f"{table}/{path}") if path in affected_folders else None
            )
            current_paths += [f"{path}/{name}" for name in names] if names else [path]
        kept = [path for path in current_paths if path not in replaced]
        self._write(table, df, self.partition_column(table), kept)

    def append_or_set_aside(
        self,
        df: DataFrame,
        partition_by: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> tuple[DataFrame, DataFrame]:
        """Append to a main and a quarantine table in one pass, and return the rows added to each.

        `columns_by_table` maps both tables, in that order, to their columns. The main table is
        partitioned by `partition_by`; rows where that column is null are quarantined.
        """
        (table, quarantine), write_dir = columns_by_table, self._new_write()
        write_table(df, f"{self._root.path}/{table}/{write_dir}", partition_by)
        added = {table: [], quarantine: []}
        for partition in self._root.list(f"{table}/{write_dir}"):
            if partition.endswith(_NULL_PARTITION):
                self._root.move(
                    f"{table}/{write_dir}/{partition}", f"{quarantine}/{write_dir}"
                )
                added[quarantine].append(write_dir)
            else:
                added[table].append(f"{write_dir}/{partition}")
        for name, partition_col in ((table, partition_by), (quarantine, None)):
            table_df = df.select(*columns_by_table[name])
            self._enter(
                name,
                table_df,
                partition_col,
                self._matching(name, table_df, partition_col) + added[name],
            )
        return self._scan(table, added[table]), self._scan(
            quarantine, added[quarantine]
        )

    def drop(self, *tables: str) -> None:
        """Drop the given tables from the next version, if they exist."""
        for table in tables:
            self._tables.pop(table, None)

    def has_changed(self, table: str) -> bool:
        """Return whether this draft has written to the table."""
        original_entry = json.loads(self._unchanged)["tables"].get(table)
        return self._tables.get(table, original_entry) != original_entry

    def publish(self) -> None:
        """Commit all changes atomically. No version is created if nothing changed."""
        if self._state() == self._unchanged:
            return
        try:
            self._root.create_text(
                f"{_VERSIONS_FOLDER}/{self.version:012d}.json", self._state()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._root.path} changed during this job"
            ) from error

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.publish()

    def _state(self) -> str:
        return json.dumps(
            {"version": self.version, "tables": self._tables, "notes": self.notes}
        )

    def _matching(
        self, table: str, df: DataFrame, partition_by: str | None
    ) -> list[str]:
        """Validate the schema and partitioning against the table, and return its folders."""
        if table not in self._tables:
            return []
        dtypes, partition_col = self._shape(table)
        if (dtypes, partition_col) != (dict(df.dtypes), partition_by):
            raise ValueError(
                f"{table} holds {dtypes} split by {partition_col}, "
                f"not {dict(df.dtypes)} split by {partition_by}"
            )
        return self._tables[table]["folders"]

    def _shape(self, table: str) -> tuple[dict[str, str], str | None]:
        schema = StructType.fromJson(self._tables[table]["schema"])
        dtypes = {field.name: field.dataType.simpleString() for field in schema}
        return dtypes, self.partition_column(table)

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None, kept: list[str]
    ) -> None:
        write_dir = self._new_write()
        write_table(df, f"{self._root.path}/{table}/{write_dir}", partition_by)
        new_folders = [write_dir]
        if partition_by:
            new_folders = [
                f"{write_dir}/{partition}"
                for partition in self._root.list(f"{table}/{write_dir}")
            ]
        self._enter(table, df, partition_by, kept + new_folders)

    def _new_write(self) -> str:
        return f"write={self.version:06d}-{uuid.uuid4().hex[:8]}"

    def _enter(
        self, table: str, df: DataFrame, partition_by: str | None, folders: list[str]
    ) -> None:
        entry = {"schema": df.schema.jsonValue(), "partition_by": partition_by}
        if table in self._tables and self._shape(table) == (
            dict(df.dtypes),
            partition_by,
        ):
            entry = self._tables[table]
        self._tables[table] = entry | {"folders": folders}


class Store:
    """Versioned tables under one root folder, by default a new one in the checkpoint folder.

    Supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._root = Folder(spark, path or new_scratch_path(spark, "store"))
        self.path = self._root.path

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, for consistent reads across tables."""
        return Snapshot(self.spark, self._root)

    def draft(self) -> Draft:
        """Start a draft of the next version."""
        return Draft(self.spark, self._root)

    def read(self, table: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(table)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, commit, and return the stored table."""
        with self.draft() as draft:
            return draft.replace(table, df, partition_by)

    def unused_folders(self) -> list[str]:
        """List the data folders that the latest version doesn't reference.

        Writes for a later version are excluded, since their job may still be running.
        """
        latest = self.snapshot()
        referenced = {
            folder for table in latest.tables for folder in latest.folders(table)
        }
        referenced |= {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for table in self._root.list():
            for write_dir in self._root.list(table):
                version = write_dir.removeprefix("write=").partition("-")[0]
                if write_dir.startswith("write=") and int(version) <= latest.version:
                    folder = f"{table}/{write_dir}"
                    partitions = [
                        name for name in self._root.list(folder) if "=" in name
                    ]
                    candidates += [
                        f"{folder}/{partition}" for partition in partitions
                    ] or [folder]
        return sorted({f"{self.path}/{folder}" for folder in candidates} - referenced)


def _table_relative_path(file: str) -> str:
    return file[file.rindex("/write=") + 1 :]
