"""Test concurrent submission of Spark actions."""

import threading
from functools import partial

from thermcast.session import run_concurrently


def test_local_properties_are_isolated_per_action(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def set_and_read(value):
        sc.setLocalProperty("thermcast.step", value)
        barrier.wait()
        return sc.getLocalProperty("thermcast.step")

    assert run_concurrently(
        spark, [partial(set_and_read, value) for value in "ab"]
    ) == ["a", "b"]
