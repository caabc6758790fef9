"""Spark session setup for the command-line jobs."""

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split partitions skewed by hot keys.
    "spark.sql.adaptive.enabled": True,
    "spark.sql.adaptive.skewJoin.enabled": True,
    # Avoid sorting by using a shuffled hash join when the smaller side has small partitions at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Without cleanup, a streaming job that refits its model accumulates checkpoints from every fit.
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Jobs run many short queries with similar plans in one session. These settings reduce per-query overhead.
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def build_session(
    app_name: str = "starcast", master: str | None = None, **settings: object
) -> SparkSession:
    """Get or create a session. Cluster sizing and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=JOB_SETTINGS | settings)
    return (builder.master(master) if master else builder).getOrCreate()
