"""Intermediate tables written to the cluster's shared folder.

A job that needs a result several times, or that loops, writes it once and
reads it back.  The written table cuts the lineage, is column-pruned on every
later read and survives lost executors, because it lies in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_work_dir

# A written table needs no shuffle files any more; without this setting they stay until
# the submitting machine next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

class Staging:
    """A fresh folder for one run of a job; every kept table gets its own subfolder."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self._made: list[tuple[DataFrame, str]] = []
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read back; the shuffle files of the write go at its end."""
        path = f"{self.root}/{self._count:03d}"
        self._count += 1
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned.

        Only call it when no DataFrame still in use reads them.
        """
        for table, path in self._made:
            if any(table is t for t in tables):
                self._delete(path)
        self._made = [(table, path) for table, path in self._made if not any(table is t for t in tables)]

    def drop_before_last(self, keep: int = 1) -> None:
        """Delete the tables of this run except the newest ``keep``, under the same condition."""
        self.drop(*(table for table, _ in self._made[:-keep]))

    def _delete(self, path: str) -> None:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
