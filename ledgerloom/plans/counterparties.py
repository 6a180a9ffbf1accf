"""Who is on the other side of payments: a directory of counterparties and alerts on split sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import squeeze_upper
from ledgerloom.plans.payments import SUM_TYPE, completed_payments


def counterparty_directory(payments: DataFrame, partner_banks: DataFrame) -> DataFrame:
    """One row per counterparty account, with its most frequent name and bank.

    Names compare in upper case with single blanks; ties go to the first name and the
    smallest bank id.  Payments are counted per spelling and bank before the shuffle,
    so a counterparty with a large share of all payments costs a few rows.
    """
    name = F.trim(F.regexp_replace(F.upper("counterparty_name"), r"\s+", " "))
    spellings = (completed_payments(payments).where(F.col("counterparty_account").isNotNull())
                 .select(squeeze_upper("counterparty_account").alias("counterparty"), F.nullif(name, F.lit("")).alias("name"),
                         F.col("counterparty_bank_id").alias("bank_id"), "transaction_date")
                 .groupBy("counterparty", "name", "bank_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("transaction_date").alias("first_day"),
                      F.max("transaction_date").alias("last_day")))
    # everything below is grouped by the counterparty first, so this is the last shuffle of payments
    counted = (spellings.repartition("counterparty")
               .withColumn("n_name", F.sum("n").over(Window.partitionBy("counterparty", "name")))
               .withColumn("n_bank", F.sum("n").over(Window.partitionBy("counterparty", "bank_id"))))
    most = lambda value, n: F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col(n)).alias("rank"), value)))[value]
    chosen = counted.groupBy("counterparty").agg(
        most("name", "n_name").alias("name"), F.count_distinct("name").alias("names"),
        most("bank_id", "n_bank").alias("bank_id"), F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"), F.sum("n").alias("payments"))
    return (chosen.join(partner_banks.select("bank_id", "country_id"), "bank_id", "left")
            .select("counterparty", "name", "names", "bank_id", "country_id", "first_day", "last_day", "payments"))


def split_payment_alerts(payments: DataFrame, limit: int = 1000, days: int = 7) -> DataFrame:
    """Customers whose payments below ``limit`` to one counterparty reach it within ``days`` days.

    One row for each day with such a payment on which it and the days before it add up
    to the limit or more.
    """
    small = completed_payments(payments).where(
        (F.col("amount") > 0) & (F.col("amount") < limit) & F.col("customer_id").isNotNull()
        & F.col("transaction_date").isNotNull() & F.col("counterparty_account").isNotNull())
    daily = (small.groupBy("customer_id", squeeze_upper("counterparty_account").alias("counterparty"),
                           F.col("transaction_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(SUM_TYPE).alias("amount")))
    recent = (Window.partitionBy("customer_id", "counterparty").orderBy(F.unix_date("day"))
              .rangeBetween(1 - days, Window.currentRow))
    return (daily.select("customer_id", "counterparty", "day", F.sum("n").over(recent).alias("payments"),
                         F.sum("amount").over(recent).cast(SUM_TYPE).alias("amount_sum"))
            .where(F.col("amount_sum") >= limit))
