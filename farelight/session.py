"""Session settings for running the jobs on a cluster.

The jobs need nothing beyond stock Spark; these settings only size the work
for large inputs.  Adaptive execution coalesces small shuffles (the
aggregates here shuffle few rows) and splits skewed partitions, and larger
input splits keep the task count of a full scan reasonable.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "farelight", settings: dict[str, str] | None = None) -> SparkSession:
    """A session with ``CLUSTER_SETTINGS`` (overridden by ``settings``); the master comes from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
