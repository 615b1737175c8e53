"""Write large DataFrames to a small number of partitions without a sort or shuffle."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Each task keeps one writer open per output partition, and falls back to sorting above this limit.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32

# With this many input splits or fewer, each scan task would write files that are too small.
_SMALL_SPLIT_COUNT = 4

_LOCK = threading.Lock()
_WRITES: Counter[SparkSession] = Counter()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers so `partitionBy` doesn't sort and spill to disk.

    An existing session setting takes precedence. Contexts may overlap, including across threads.
    """
    with _LOCK:
        if (
            owns_setting := spark in _WRITES
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _WRITES[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _LOCK:
                _WRITES[spark] -= 1
                if not _WRITES[spark]:
                    del _WRITES[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def write_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet to a new folder, optionally partitioned by `partition_by`.

    Uses Zstandard compression unless the session configures a codec.
    """
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    with unsorted_writes(rows.sparkSession):
        rows.write.parquet(path, partitionBy=partition_by, compression=codec)


def is_large_input(rows: DataFrame) -> bool:
    """Return whether the estimated size exceeds `_SMALL_SPLIT_COUNT` splits. Runs no Spark job."""
    split_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > _SMALL_SPLIT_COUNT * split_bytes
    )
