"""A Spark session configured for large airline tables.

Settings are only defaults: anything already set on the builder, in
``spark-defaults.conf`` or on the command line wins.

- Adaptive execution re-plans at run time from measured sizes: it coalesces
  small shuffle partitions, splits skewed ones in joins, and turns shuffle joins
  into broadcast joins when a side turns out small.
- Many shuffle partitions (AQE coalesces them) keep each task's share of a
  100 TB shuffle within executor memory; 256 MiB scan splits keep tasks long
  enough to amortise scheduling.
- Times are UTC, so dates derived from timestamps do not depend on the cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LARGE_SCALE_DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """``getOrCreate`` a session, then fill in ``LARGE_SCALE_DEFAULTS`` where nothing else is set."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    configured = spark.sparkContext.getConf()
    for key, value in LARGE_SCALE_DEFAULTS.items():
        if not configured.contains(key):
            spark.conf.set(key, value)
    for key, value in (settings or {}).items():
        spark.conf.set(key, value)
    return spark
