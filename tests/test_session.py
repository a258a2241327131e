import threading
import time

import pytest

from tripcast.session import run_concurrently


def test_steps_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(2, timeout=30)

    def run_step(name):
        start_barrier.wait()
        return name, sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark, lambda: run_step("first"), lambda: run_step("second")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [("first", "nightly"), ("second", "nightly")]


def test_exception_propagates_only_after_other_steps_finish(spark):
    finished = threading.Event()

    def run_slow_step():
        time.sleep(0.2)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert finished.is_set()
