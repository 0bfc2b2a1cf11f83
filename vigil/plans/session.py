"""Session settings the jobs are designed for.

Apply them when building a session (``builder.config(map=...)``) or at
runtime with :func:`configure`; settings already present are kept.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # epoch-second clocks are turned into UTC timestamps and days
    "spark.sql.session.timeZone": "UTC",
    # runtime re-planning: coalesce small shuffle partitions, split skewed join keys
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # read large exports in bounded splits
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Set each recommended runtime setting that the session does not set yet."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark
