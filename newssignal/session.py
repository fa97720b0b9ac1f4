"""Session settings and shared-storage helpers.

All jobs bucket time in UTC, so every entry point pins the session time zone.
Folders for lineage cuts, exports and streaming state live under the cluster's
``spark.checkpoint.dir``, which must be shared storage on a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; day and hour buckets depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent a private folder is created, but only in local
    mode; on a cluster a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newssignal-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared storage root."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that is used more than once to the shared folder and read it back.

    This also cuts the lineage: later jobs reread the files, and a lost executor
    costs only the tasks it was running.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
