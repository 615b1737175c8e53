"""Scratch storage for intermediate results that must survive executor loss.

Everything is written to the shared folder set by `spark.checkpoint.dir`. Returned DataFrames read
these files lazily, so the files are only deleted if created within `freed_afterwards`. Apply an
age-based retention policy to the folder.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import Folder

_SETUP_LOCK = threading.Lock()
_FOLDERS_TO_CLEAN: ContextVar[list[str] | None] = ContextVar(
    "scratch folders to free", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="tallyhouse-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for aggregates read in full."""
    get_checkpoint_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    if (cleanup_paths := _FOLDERS_TO_CLEAN.get()) is not None:
        cleanup_paths.append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Best for large tables read selectively.

    Also use this for tables carried across loop iterations. A checkpoint keeps the optimizer's
    size estimate, which every join multiplies, until computing the estimate stalls the job.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "table")
    df.write.parquet(folder)
    if (cleanup_paths := _FOLDERS_TO_CLEAN.get()) is not None:
        cleanup_paths.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def freed_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and materialized tables created within the block."""
    cleanup_paths: list[str] = []
    token = _FOLDERS_TO_CLEAN.set(cleanup_paths)
    try:
        yield
    finally:
        _FOLDERS_TO_CLEAN.reset(token)
        for folder in cleanup_paths:
            Folder(spark, folder).delete()


def checkpoint_if_needed(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it is cheap to reuse, unless it only scans stored data."""
    return df if _is_scan_only(df._jdf.queryExecution().analyzed()) else checkpoint(df)


def _is_scan_only(plan) -> bool:
    """Return whether a logical plan only selects, renames and unions columns of stored tables."""
    node_name = plan.nodeName()
    if node_name == "Project":
        columns = (
            _without_alias(column) for column in _iter_scala_seq(plan.projectList())
        )
        only_column_refs = all(
            column.nodeName() == "AttributeReference" for column in columns
        )
        return only_column_refs and _is_scan_only(plan.child())
    if node_name == "Union":
        return all(map(_is_scan_only, _iter_scala_seq(plan.children())))
    return node_name in ("LogicalRelation", "LogicalRDD", "LocalRelation")


def _without_alias(column):
    return column.child() if column.nodeName() == "Alias" else column


def _iter_scala_seq(sequence) -> Iterator:
    return (sequence.apply(index) for index in range(sequence.size()))
