"""The customer history dimension maintained from a stream of customer images.

Each micro-batch lands its images in ``landed/batch_id=<n>`` and sets aside
its unparseable KYC rows in ``quarantine/batch_id=<n>``.  The history is then
rebuilt from every landed image with the one-pass replay of daily loads
(:func:`ledgerloom.plans.customers.customer_history_replay`), which depends
only on the images and their landing times, never on arrival order, and is
written to ``history/batch_id=<n>``.  Readers use the newest history folder.
Writes overwrite their own batch folder, so a batch replayed after a restart
from the checkpoint gives the same result.

The rebuild reads all landed images on every batch; that keeps the job
exact under any arrival order.  Limiting it to the customers a batch touches
(plus those whose tied images repeat daily) is the next step for large
streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerloom.plans.customers import customer_history_replay, quarantine_rows
from ledgerloom.sources.schemas import source_schema
from ledgerloom.sources.tables import read_stream


class CustomerHistoryStream:
    """Paths of one streaming customer-history job below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self._path('landed')}/batch_id={batch_id}")
        schema = source_schema("crm_customers")
        landed = (self.spark.read.schema(schema).parquet(self._path("landed"))
                  .select(*schema.fieldNames()))
        (quarantine_rows(self.spark.read.parquet(f"{self._path('landed')}/batch_id={batch_id}"))
         .write.mode("overwrite").parquet(f"{self._path('quarantine')}/batch_id={batch_id}"))
        (customer_history_replay(landed)
         .write.mode("overwrite").parquet(f"{self._path('history')}/batch_id={batch_id}"))

    def run(self, location: str, table: str = "crm_customers",
            max_files_per_trigger: int | None = None):
        """Start (or resume from the checkpoint) the stream over a landing location."""
        landed = read_stream(self.spark, location, table, max_files_per_trigger)
        return (landed.writeStream
                .option("checkpointLocation", self._path("checkpoint"))
                .foreachBatch(self._write_batch)
                .trigger(availableNow=True).start())

    def history(self) -> DataFrame | None:
        """The newest rebuilt history, or None before the first batch."""
        try:
            all_batches = self.spark.read.parquet(self._path("history"))
        except AnalysisException:
            return None
        newest = all_batches.agg(F.max("batch_id")).first()[0]
        return all_batches.where(F.col("batch_id") == newest).drop("batch_id")
