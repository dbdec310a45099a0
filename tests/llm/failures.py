"""Fault injection that simulates executor loss in local mode."""

import random
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, mean_seconds: float = 1.0
) -> Iterator[set[int]]:
    """Drop all shuffle output at random intervals, and yield a set that collects the ids of the affected jobs.

    Each job is affected at most once, so it stays within Spark's limit on stage attempts.
    """
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    affected_jobs: set[int] = set()
    stop_event, rng = Event(), random.Random(0)

    def drop_shuffle_output() -> None:
        while not stop_event.wait(rng.uniform(0, 2 * mean_seconds)):
            active_jobs = status_tracker.getActiveJobsIds()
            if active_jobs and affected_jobs.isdisjoint(active_jobs):
                map_output_tracker.removeOutputsOnHost(
                    spark.conf.get("spark.driver.host")
                )
                affected_jobs.update(active_jobs)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
    future.result()
