"""Recommended Spark settings for running the sales mart.

The library never changes session settings itself; callers build their
session with these (or their cluster's own) before running jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings the plans are designed for.

    Adaptive execution re-plans at runtime: it coalesces small shuffle
    partitions, turns a sort-merge join into a broadcast join when the
    measured side is small, and splits a skewed join partition (one product
    or one account holding a large share of lines). ``shuffle_partitions`` is
    the ceiling adaptive execution coalesces down from; size it so that one
    partition of the largest shuffle (order lines keyed by SalesOrderID)
    stays within an executor's memory, about 128-256 MB each.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def local_session(cores: int = 8, app: str = "salesmart", **extra: str) -> SparkSession:
    """A local session with the recommended settings, for laptops and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = {**recommended_conf(shuffle_partitions=max(8, 2 * cores)), "spark.ui.enabled": "false", **extra}
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
