"""Streaming payment fact and daily totals from the landed payment rows.

The stream only filters: completed rows (status trimmed and upper-cased
``COMPLETED``) go to ``foreachBatch``.  It keeps no state and no watermark, so a
payment counts however late it lands and whatever date it carries.

Each micro-batch writes, into folders of its own batch id (overwritten on
replay, so a restart from the checkpoint is exactly-once):

* ``changes/batch_id=<n>/id_range=<r>``: the newest completed row of each payment
  in the batch; the payment fact is the newest of them per payment, a view
  readers can query while the stream runs;
* ``day_deltas/batch_id=<n>``: per transaction date, the change in completed
  payments, amount and non-NULL amounts, found by comparing each new row with the
  payment's previous newest row; daily totals are the sums of the deltas.

Payment ids grow with time, so a batch touches few id ranges, and only the log's
folders of those ranges are read to find previous rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_key
from ledgerloom.functions.text import normalized_status
from ledgerloom.operators.relational import lookup_join
from ledgerloom.plans.facts import COMPLETED
from ledgerloom.plans.payments import SUM_TYPE
from ledgerloom.sources.tables import read_stream

KEPT = ("payment_id", "transaction_date", "customer_id", "account_id", "amount", "commission",
        "counterparty_bank_id", "last_update")
CHANGE_SCHEMA = ("payment_id bigint, transaction_date date, customer_id bigint, "
                 "account_id bigint, amount decimal(18,2), commission decimal(18,2), "
                 "counterparty_bank_id bigint, last_update timestamp, batch_id int, id_range bigint")
DELTA_SCHEMA = ("transaction_date date, payments bigint, amount decimal(38,2), amounts bigint, "
                "batch_id int")
IDS_PER_RANGE = 1_000_000


def completions(landed: DataFrame) -> DataFrame:
    """Completed rows of the landed ones, with the columns that are kept."""
    return landed.where(normalized_status("status") == COMPLETED).select(*KEPT)


class PaymentStream:
    """Paths of one streaming payment job below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/day_deltas"

    def _changes(self) -> DataFrame:
        return self._read(self.changes_path, CHANGE_SCHEMA)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Land the batch's rows first, then derive the deltas from the files,
        # so the landed input is read once.
        batch_path = f"{self.changes_path}/batch_id={batch_id}"
        newest = Window.partitionBy("payment_id").orderBy(F.col("last_update").desc())
        (batch.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")
         .withColumn("id_range", F.floor(F.col("payment_id") / IDS_PER_RANGE))
         .write.mode("overwrite").partitionBy("id_range").parquet(batch_path))
        newest_now = self.spark.read.schema(CHANGE_SCHEMA.replace(", batch_id int", "")).parquet(
            batch_path)
        ranges = [r["id_range"] for r in newest_now.select("id_range").distinct().collect()]
        earlier = self._changes().where((F.col("batch_id") < batch_id)
                                        & F.col("id_range").isin(ranges))
        previous = (earlier.join(newest_now.select("payment_id"), "payment_id", "left_semi")
                    .withColumn("_rank", F.row_number().over(
                        Window.partitionBy("payment_id")
                        .orderBy(F.col("last_update").desc(), F.col("batch_id").desc())))
                    .where("_rank = 1").drop("_rank", "batch_id"))
        old = previous.select("payment_id", *[F.col(c).alias(f"_old_{c}") for c in KEPT[1:]])
        paired = newest_now.join(old, "payment_id", "left").where(
            F.col("_old_last_update").isNull()
            | (F.col("last_update") > F.col("_old_last_update")))
        plus = paired.select("transaction_date", F.lit(1).alias("_sign"), "amount")
        minus = (paired.where(F.col("_old_last_update").isNotNull())
                 .select(F.col("_old_transaction_date").alias("transaction_date"),
                         F.lit(-1).alias("_sign"), F.col("_old_amount").alias("amount")))
        deltas = (plus.unionByName(minus).groupBy("transaction_date")
                  .agg(F.sum("_sign").cast("bigint").alias("payments"),
                       F.sum(F.col("amount") * F.col("_sign")).cast(SUM_TYPE).alias("amount"),
                       F.sum(F.when(F.col("amount").isNotNull(), F.col("_sign")))
                       .cast("bigint").alias("amounts")))
        deltas.write.mode("overwrite").parquet(f"{self.deltas_path}/batch_id={batch_id}")

    def run(self, location: str, table: str = "payments",
            max_files_per_trigger: int | None = None, available_now: bool = True):
        """Start (or resume from the checkpoint) the stream over a landing location."""
        landed = read_stream(self.spark, location, table, max_files_per_trigger)
        writer = (completions(landed).writeStream.outputMode("append")
                  .option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self._write_batch))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def _read(self, path: str, schema: str) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hadoop_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def completed_payments(self, partner_banks: DataFrame) -> DataFrame:
        """The payment fact as of the batches written so far: one row per payment."""
        newest = Window.partitionBy("payment_id").orderBy(F.col("last_update").desc(),
                                                          F.col("batch_id").desc())
        current = (self._changes().withColumn("_rank", F.row_number().over(newest))
                   .where("_rank = 1"))
        banks = partner_banks.select(F.col("bank_id").alias("_bank_id"),
                                     F.col("country_id").alias("country_id"))
        with_country = lookup_join(current, banks,
                                   current["counterparty_bank_id"] == banks["_bank_id"], "left")
        return with_country.select("payment_id", date_key("transaction_date").alias("date_id"),
                                   "customer_id", "account_id", "amount", "commission",
                                   "country_id")

    def daily_totals(self) -> DataFrame:
        """Completed payments and their value per transaction date, from the deltas."""
        sums = (self._read(self.deltas_path, DELTA_SCHEMA).groupBy("transaction_date")
                .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("_amount"),
                     F.sum("amounts").alias("_amounts")))
        return (sums.where(F.col("payments") > 0)
                .select("transaction_date", F.col("payments").cast("bigint").alias("payments"),
                        F.when(F.col("_amounts") > 0, F.col("_amount")).cast(SUM_TYPE)
                        .alias("amount_sum")))
