"""Concurrent submission of independent Spark jobs."""

import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT = 6


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], object], max_workers: int = MAX_CONCURRENT
) -> list:
    """Run ``tasks`` in a thread pool and return their results in order. The first failure cancels the others.

    Tree training synchronizes after every tree level, so other jobs can use the idle executors at little extra cost.
    Each thread inherits the caller's job group, scheduler pool and scratch scope. At most ``max_workers`` run at once.
    """
    job_tag = f"starcast-{uuid.uuid4().hex}"

    def run_task(task: Callable[[], object]) -> object:
        spark.sparkContext.addJobTag(job_tag)
        return task()

    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_task), task
            )
            for task in tasks
        ]
        try:
            for future in wait(futures, return_when=FIRST_EXCEPTION).done:
                future.result()
        finally:
            while running := [
                future for future in futures if not (future.done() or future.cancel())
            ]:
                spark.sparkContext.cancelJobsWithTag(job_tag)
                wait(running, timeout=0.1)
    return [future.result() for future in futures]
