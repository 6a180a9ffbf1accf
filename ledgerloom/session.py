"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session clock (date keys and "calendar date of
# a timestamp" are defined in UTC), adaptive execution for skewed joins and
# partition coalescing, and ANSI mode as Spark 4 ships it.  Partition
# overwrite behaviour is set on each write that needs it.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerloom") -> SparkSession:
    """A session with the settings above, for command-line runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (builder
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the setting whose value changes results: UTC for dates of timestamps.

    Partition overwrite behaviour is chosen per write, not for the session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their warehouse tables, stream checkpoints and lineage cuts
    below it.  A session that runs in one process may do without the setting
    and then uses its SQL warehouse folder; on a cluster that folder may lie on
    the driver's own disk, so there the setting is required.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # SparkContext appends a per-application folder; keep its parent so
        # separate runs see the same shared area.
        return root.rstrip("/").rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ledgerloom"
    spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping any folder already set."""
    if not spark.sparkContext.getCheckpointDir():
        shared_root(spark)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder for one run of a job (warehouse, stream)."""
    return f"{shared_root(spark)}/ledgerloom/{purpose}-{uuid.uuid4().hex[:12]}"
