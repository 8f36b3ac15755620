"""Session settings and the shared work folder used by jobs that write.

Jobs that must persist something (a loaded fact table, a stream checkpoint, a round-trip copy)
write below one shared folder: the one the cluster names in ``spark.checkpoint.dir``. Every run
takes a fresh sub-folder, so nothing is ever written over data that a plan is still reading.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "tidepool",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, no web UI.

    ``checkpoint_dir`` is only applied when the cluster has not configured one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Streaming state (open windows, seen ids) in RocksDB: off the JVM heap, so state that
        # grows with the number of keys does not lengthen garbage collection.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: month keys, days and labels are all defined in UTC.

    JSON objects may repeat a field name, as in other JSON readers; the last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where this process found it.

    Needed by jobs whose tasks run functions of the package, if the session was started elsewhere.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    settings = spark.sparkContext.environment
    paths = [p for p in settings.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        settings["PYTHONPATH"] = os.pathsep.join([root, *paths])


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the cluster's checkpoint folder.

    When the session has none, the warehouse folder (also a cluster-wide location) is used and
    registered as the checkpoint folder, so that ``DataFrame.checkpoint`` works as well.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = warehouse.rstrip("/") + "/_tidepool_work"
    spark.sparkContext.setCheckpointDir(root)
    found = spark.sparkContext.getCheckpointDir() or root
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder below the work root, named after what it will hold."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local paths can be handed to Python file APIs."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


