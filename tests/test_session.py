"""Test concurrent execution of job steps."""

from functools import partial
from threading import Barrier

from tallyhouse.session import run_concurrently


def test_steps_inherit_local_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(name: str) -> tuple[str, str]:
        inherited = sc.getLocalProperty("step")
        barrier.wait()
        sc.setLocalProperty("step", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("step")

    sc.setLocalProperty("step", "caller")
    try:
        results = run_concurrently(
            spark, partial(run_step, "a"), partial(run_step, "b")
        )
    finally:
        sc.setLocalProperty("step", None)
    assert results == [("caller", "a"), ("caller", "b")]
