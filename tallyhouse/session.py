"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def get_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the session configured by `spark-submit`, or a local one with `local_cores` cores.

    Job results are the same in any session; the settings here only affect performance.
    """
    builder = SparkSession.builder.appName("tallyhouse")
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.driver.memory", "8g")
            .config("spark.sql.shuffle.partitions", local_cores)
            # Allow a file of a few megabytes to be scanned by several cores.
            .config("spark.sql.files.openCostInBytes", "256k")
            # Reduce planning and codegen overhead, a large part of a short job's runtime.
            .config("spark.python.sql.dataFrameDebugging.enabled", "false")
            .config("spark.sql.artifact.isolation.enabled", "false")
            .config("spark.sql.codegen.cache.maxEntries", 1000)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    This lets one step's last tasks overlap with another's first tasks. If a step fails, its
    exception is raised after the other steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each step needs its own copy of the local properties, which identify its running query.
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
