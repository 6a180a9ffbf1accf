"""Follows money from one account through later internal transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date
from ledgerloom.operators.staging import Staging
from ledgerloom.plans.networks import internal_transfers


def transfer_days(payments: DataFrame, bank_accounts: DataFrame, since) -> DataFrame:
    """``(src, dst, day)``: the days on which one account sent money to another, reversals left out."""
    moved = internal_transfers(payments, bank_accounts)
    return (moved.where((F.col("transaction_date") >= F.lit(as_date(since)))
                        & (F.col("amount").isNull() | (F.col("amount") >= 0)))
            .select(F.col("account_id").alias("src"), F.col("to_account_id").alias("dst"),
                    F.col("transaction_date").alias("day")).distinct())


def trace_funds(transfers: DataFrame, suspect: int, since) -> DataFrame:
    """Accounts that money leaving ``suspect`` from day ``since`` on could have reached.

    ``transfers`` holds ``(src, dst, day)``.  In a chain, each transfer leaves the account
    just reached on the same day or later.  One row per account but the suspect:
    ``reached_on``, the earliest day a chain arrives, and ``transfers``, the fewest
    transfers of any chain, which may be another one.

    Round k finds the earliest day on which k transfers can reach an account.  Only
    accounts reached earlier than by any shorter chain go on to the next round: whatever
    a later and longer chain could reach, the earlier and shorter one reaches too.  So
    the first round that reaches an account gives its fewest transfers, the last
    improvement its earliest day, and every round reads just the transfers of accounts
    that improved.
    """
    spark = transfers.sparkSession
    edges = Staging(spark, "transfers").keep(transfers.where("src != dst"))
    found, rounds = Staging(spark, "traced"), Staging(spark, "trace-rounds")
    start = spark.range(1).select(F.lit(suspect).cast("long").alias("account_id"),
                                  F.lit(as_date(since)).alias("reached_on"), F.lit(0).alias("transfers"))
    best = found.keep(start)
    improved = rounds.keep(start)
    while not improved.isEmpty():
        leaving = improved.select(F.col("account_id").alias("src"), F.col("reached_on").alias("_from"),
                                  (F.col("transfers") + 1).alias("transfers"))
        arrivals = (edges.join(leaving, "src").where("day >= _from")
                    .groupBy(F.col("dst").alias("account_id"))
                    .agg(F.min("day").alias("reached_on"), F.min("transfers").alias("transfers")))
        known = best.select("account_id", F.col("reached_on").alias("_known"))
        improved = rounds.keep(arrivals.join(known, "account_id", "left")
                               .where("_known IS NULL OR reached_on < _known").drop("_known"))
        best = found.keep(best.unionByName(improved).groupBy("account_id").agg(
            F.min("reached_on").alias("reached_on"), F.min("transfers").alias("transfers")))
        rounds.drop_before_last()
        found.drop_before_last()
    return best.where(F.col("account_id") != suspect)
