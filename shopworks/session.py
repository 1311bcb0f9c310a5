"""Session helpers: a configured SparkSession and the shared working folder.

Jobs publish tables and keep streaming progress under one shared folder. On a
cluster that folder is the one named by ``spark.checkpoint.dir`` (it must be
on storage every executor can reach). Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "shopworks.warehouse.dir"
LOCAL_SHARED_CONF = "shopworks.local.shared.dir"


def build_session(master: str | None = None, app_name: str = "shopworks",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: text dates in the sources are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder, registered as its checkpoint folder; a cluster session
    without it is an error, because a machine-local folder would not be seen
    by the executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    local = spark.conf.get(LOCAL_SHARED_CONF, None)
    if local:
        return local
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a shared folder (e.g. on "
            "HDFS or object storage) so jobs can publish tables and checkpoints")
    # spark.checkpoint.dir cannot change in a running session, so the local
    # folder is remembered under a setting of this library
    path = tempfile.mkdtemp(prefix="shopworks-")
    spark.conf.set(LOCAL_SHARED_CONF, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder where jobs publish the tables built from ``source_dir``.

    ``shopworks.warehouse.dir`` overrides it. By default it sits in the shared
    folder, one sub-folder per source folder so that tables built from
    different inputs never mix (incremental jobs read their own earlier output).
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = shared_dir(spark) + "/warehouse"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{tag}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run's files; writers create it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
