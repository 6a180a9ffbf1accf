"""Streams: restart from the checkpoint mid-way and still equal the batch answers."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.plans import customers
from ledgerloom.plans.oracle import oracle_queries
from ledgerloom.sources.tables import Sources
from ledgerloom.streaming.customers import CustomerHistoryStream
from ledgerloom.streaming.payments import PaymentStream
from tests.compare import assert_same_rows
from tests.conftest import duck_views


def _land_in_parts(df, folder: str, parts: int, order_col: str) -> list[str]:
    """Write a table as several files in landing order; returns the file folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_files(spark, src_folder: str, landing: str, name: str) -> None:
    spark.read.parquet(src_folder).coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def test_payment_stream_restarts_without_losing_or_repeating(spark, sf001):
    src = Sources(spark, sf001)
    scratch = tempfile.mkdtemp(prefix="pay-stream-", dir="/tmp")
    parts = _land_in_parts(src.payments, f"{scratch}/parts", 3, "last_update")
    landing = f"{scratch}/landing"
    stream = PaymentStream(spark, f"{scratch}/job")
    _copy_files(spark, parts[0], landing, "payments.parquet")
    stream.run(landing).awaitTermination()
    for p in parts[1:]:
        _copy_files(spark, p, landing, "payments.parquet")
    # a new job object on the same folders: it resumes from the checkpoint
    PaymentStream(spark, f"{scratch}/job").run(landing, max_files_per_trigger=1).awaitTermination()
    duck = duck_views(sf001)
    assert_same_rows(stream.completed_payments(src.partner_banks).collect(),
                     duck.sql(oracle_queries()["stream_completed_payments"]).fetchall(), "fact")
    assert_same_rows(stream.daily_totals().collect(),
                     duck.sql(oracle_queries()["stream_daily_payment_totals"]).fetchall(), "totals")


def test_customer_stream_equals_replay_whatever_the_arrival_order(spark, sf001):
    src = Sources(spark, sf001)
    scratch = tempfile.mkdtemp(prefix="cust-stream-", dir="/tmp")
    # land newest images first, the reverse of their landing times
    parts = _land_in_parts(src.crm_customers.withColumn("_o", -F.unix_micros("last_update")),
                           f"{scratch}/parts", 3, "_o")
    landing = f"{scratch}/landing"
    job = CustomerHistoryStream(spark, f"{scratch}/job")
    _copy_files(spark, parts[0], landing, "crm_customers.parquet")
    job.run(landing).awaitTermination()
    for p in parts[1:]:
        _copy_files(spark, p, landing, "crm_customers.parquet")
    CustomerHistoryStream(spark, f"{scratch}/job").run(landing).awaitTermination()
    assert_same_rows(job.history().collect(),
                     customers.customer_history_replay(src.crm_customers).collect(), "history")
