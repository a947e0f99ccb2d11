"""Session settings and shared work folders.

Every job in this package assumes a UTC session time zone: calendar dates of
event times (``to_date``) and hour truncation are defined in UTC.  Jobs that
need a folder for intermediate tables take it from ``spark.checkpoint.dir``,
which on a cluster names shared storage that survives the loss of executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "eventloom", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session configured for the event jobs.

    Adaptive execution re-plans joins and shuffle partition counts at run time
    and splits skewed partitions, which matters for the hot bot account and the
    hot repositories; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC and let JSON parsing keep the last duplicate key."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local session without one gets a fresh folder of its
    own; a cluster session must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    folder = tempfile.mkdtemp(prefix="eventloom-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark)
    return join_path(base, f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, leaf: str) -> str:
    """Join a folder and a name, for local paths and URIs alike."""
    if "://" in base:
        return base.rstrip("/") + "/" + leaf
    return os.path.join(base, leaf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def materialize(df, name: str):
    """Write ``df`` once as Parquet in a fresh work folder and read it back.

    Used for an intermediate table that several later steps read: it is
    computed once, each reader prunes it to its own columns, and its lineage
    is cut, so a lost executor costs a re-read rather than a recomputation.
    """
    path = join_path(work_dir(df.sparkSession, name), "data")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
