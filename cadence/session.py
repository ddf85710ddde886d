"""Session settings and the shared folder for stored stages."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cadence", driver_memory: str = "12g"
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI.

    driver_memory only applies when this call starts the JVM, as on a local master.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; dates and formatted times are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling job wrote itself in the same run, in whatever store it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored stages.

    Taken from ``spark.checkpoint.dir``. On a local master without one, a fresh folder is made
    and registered; on a cluster the setting is required, because a machine-local folder is
    not visible to every executor.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cadence-")
    sc.setCheckpointDir(folder)
    return folder
