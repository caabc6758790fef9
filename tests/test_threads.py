import time

import pytest

from starcast.threads import run_concurrently


def test_results_are_returned_in_submission_order(spark):
    assert run_concurrently(spark, *[spark.range(n).count for n in range(6)]) == list(
        range(6)
    )


def test_failure_cancels_remaining_steps(spark):
    completions = []

    def run_jobs_until_deadline():
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline:
            spark.range(10**7).selectExpr("sum(hash(id))").collect()
        completions.append("ran to the end")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_jobs_until_deadline, lambda: 1 / 0)
    assert not completions
