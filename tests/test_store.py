"""Test the store's transactional guarantees and checkpoint directory resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import ConcurrentWriteError, MissingTableError
from tallyhouse.sources.scratch import get_checkpoint_folder
from tests.support import format_rows


def make_yearly_df(spark, label: str, *years: int):
    df = spark.range(1).select(F.explode(F.lit(list(years))).alias("year"))
    return df.withColumn("x", F.lit(label))


def test_multi_table_commit_is_atomic_and_old_snapshots_stay_readable(spark, store):
    store.replace("a", spark.range(1))
    old_snapshot = store.snapshot()
    with store.draft() as draft:
        draft.replace("a", spark.range(2))
        draft.replace("b", spark.range(3))
        assert (store.snapshot().tables, store.read("a").count()) == (["a"], 1)
    assert [
        store.read("a").count(),
        store.read("b").count(),
        old_snapshot.read("a").count(),
    ] == [2, 3, 1]


def test_failed_job_publishes_nothing(spark, store):
    with pytest.raises(ZeroDivisionError), store.draft() as draft:
        draft.replace("a", spark.range(2))
        raise ZeroDivisionError
    with pytest.raises(MissingTableError):
        store.read("a")


def test_conflicting_concurrent_write_is_rejected(spark, store):
    stale_draft = store.draft()
    stale_draft.replace("a", spark.range(2))
    store.replace("a", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_draft.publish()
    assert store.read("a").count() == 1


def test_partitions_are_appended_replaced_and_cleared(spark, store):
    store.replace("t", make_yearly_df(spark, "old", 2020, 2021, 2022), "year")
    with store.draft() as draft:
        draft.append("t", make_yearly_df(spark, "more", 2020, 2021), "year")
        draft.replace_partitions(
            "t", make_yearly_df(spark, "new", 2021), "year", [2021, 2022]
        )
    assert format_rows(store.read("t")) == ["2020 more", "2020 old", "2021 new"]
    unused_folders = sorted(Path(folder).name for folder in store.unused_folders())
    assert unused_folders == ["year=2021", "year=2021", "year=2022"]


def test_unused_folders_exclude_in_progress_writes(spark, store):
    store.replace("a", spark.range(1))
    store.draft().replace("a", spark.range(2))
    assert store.unused_folders() == []


def test_append_rejects_schema_mismatch(spark, store):
    store.replace("t", make_yearly_df(spark, "old", 2020), "year")
    with pytest.raises(ValueError, match="t holds"):
        store.draft().append(
            "t", make_yearly_df(spark, "new", 2020).withColumn("x", F.lit(1)), "year"
        )


def test_empty_table_preserves_schema(spark, store):
    df = make_yearly_df(spark, "old", 2020)
    stored_df = store.replace("t", df.limit(0), "year")
    assert (stored_df.dtypes, stored_df.count()) == (df.dtypes, 0)


def mock_cluster_session(**conf):
    """Return a mock YARN session and a list of the checkpoint paths set; paths need not exist."""
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_cluster_session()[0])
