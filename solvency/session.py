"""Session helpers: building a session and locating shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", partitions: int = 8,
                  app_name: str = "solvency", driver_memory: str = "16g") -> SparkSession:
    """A session configured for this library.

    Adaptive execution is on so that Spark re-plans joins from runtime sizes
    (broadcasting only what it measured to be small) and splits skewed
    partitions; the session time zone is pinned so that dates never shift.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system.  Only a local
    session without the setting gets a fresh temporary folder of its own,
    which is then also registered as the checkpoint directory.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="solvency-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Where a named output table lies unless its job is given a place.

    The folder is that of the setting ``spark.solvency.tables.dir``, or else
    ``tables`` in the folder that was set for checkpoints.  Both are the same in every
    application, so a later run replaces the table of an earlier one.
    """
    folder = spark.conf.get("spark.solvency.tables.dir", None)
    # Spark adds a folder of its own for each application to the one that was set.
    return f"{(folder or shared_dir(spark).rpartition('/')[0] + '/tables').rstrip('/')}/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_os_path(path), exist_ok=True)


def materialize(df):
    """Cut the lineage of ``df`` before iterative work.

    A reliable checkpoint in the shared checkpoint folder: later plans start
    from the saved rows, so each pass of an iterative fit is planned in
    milliseconds and a lost executor never forces recomputing the inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
