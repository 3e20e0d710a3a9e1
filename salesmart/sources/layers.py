"""Naming and persisting the raw, store and publish layers.

Views make a layer queryable by name within the session. Durable layers are
Parquet-backed named tables below an explicit location. Every run writes new
folders and then takes over the names, so a rerun replaces rather than appends.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def register_layer(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session view under its name (raw_*, store_*, publish_*)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs keep durable tables and streaming checkpoints below it, so they
    survive the loss of any executor. A checkpoint folder set on the
    SparkContext is used next. Only in a local session without either (a
    laptop or a test) is a private folder created and set as the checkpoint
    folder; on a cluster it would lie on a different disk of every machine.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines of the cluster share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable location under the shared folder for one job's tables or state."""
    return "/".join([shared_dir(spark), "salesmart", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the shared folder, for one run's scratch output."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def staged(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below the shared folder and read back.

    Later steps start from the written files, so a lost executor costs the
    tasks it ran and not the whole lineage, and nothing is computed twice.
    """
    path = fresh_dir(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a new folder below ``path`` and point the named table ``name`` to it.

    The files of earlier runs stay, so results that still read them remain
    valid; ``unused_folders`` lists those that no table points to any more.

    ``bucket_by=(n, column)`` writes n buckets hashed and sorted on the
    column, so later joins and groupings on it between tables bucketed alike
    need no shuffle. Returns the table as read back from storage, so later
    steps start from the written files instead of recomputing the lineage.
    """
    spark = df.sparkSession
    # The catalog's name, so that a session view called the same never stands in for the table.
    table = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    writer = df.write.mode("overwrite").format("parquet").option("path", f"{path}/{uuid.uuid4().hex}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets, column = bucket_by
        writer = writer.bucketBy(buckets, column).sortBy(column)
    writer.saveAsTable(table)
    return spark.table(table)


def write_layer(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write every table of a layer under ``root``; returns each table read back."""
    return {name: write_table(df, name, f"{root}/{name}") for name, df in tables.items()}


def unused_folders(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Folders that earlier runs of ``write_table`` left below ``root``: folder, files, bytes and last_written.

    Only folders are listed that no table of the current database points to and
    that nothing was written to for ``days``. They are not removed: a result
    that was kept longer may still read them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path", "length", "modificationTime")
    folder = F.regexp_extract("path", "^(.*/[0-9a-f]{32})/", 1)
    found = files.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.max("modificationTime").alias("last_written"))
    database = spark.catalog.currentDatabase()
    tables = [f"{database}.{t.name}" for t in spark.catalog.listTables(database) if not t.isTemporary]
    used = [r.data_type for t in tables for r in spark.sql(f"DESCRIBE TABLE EXTENDED {t}").where("col_name = 'Location'").collect()]
    # Locations are written with one slash or three behind "file:".
    plain = F.regexp_replace("folder", "^file:/+", "/")
    kept = [re.sub("^file:/+", "/", location) for location in used]
    return found.where((F.col("folder") != "") & ~plain.isin(kept) & (F.col("last_written") < F.current_timestamp() - F.make_dt_interval(F.lit(days))))
