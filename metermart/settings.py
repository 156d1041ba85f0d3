"""Runtime SQL settings for running the jobs over large inputs on a cluster.

These are session-level Spark SQL settings, applied by ``apply_cluster_settings`` at the
start of a job. They size tasks by bytes instead of fixed counts: scans split files into
splits of ``maxPartitionBytes``; shuffles start with many partitions and adaptive execution
coalesces them to the advisory size at run time, splits skewed join partitions, and turns
joins into broadcasts only when a side measures under the threshold.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.ansi.enabled": "true",
}


def apply_cluster_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set the cluster defaults above (and any overrides) on the session."""
    for k, v in {**CLUSTER_SQL_CONF, **(overrides or {})}.items():
        spark.conf.set(k, v)
