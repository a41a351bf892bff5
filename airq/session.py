"""Session settings for running the jobs on a cluster.

Adaptive execution re-plans each stage from the sizes it observed: it merges
small shuffle partitions, splits skewed ones in joins, and turns joins with a
small side into broadcast joins.  Partition sizes are set so that a task
handles a few hundred megabytes, which fits executor memory at any input size.
"""

from pyspark.sql import SparkSession

CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "airq", conf: dict = None) -> SparkSession:
    """A session with the cluster defaults; settings in `conf` take precedence."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
