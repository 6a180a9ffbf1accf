"""Payment reporting on the landed payment change rows.

The core system lands one row per status change of a payment (plus some
exact re-deliveries).  Reports count a payment once, by its newest row: a
*completed payment* is a payment whose newest row has status ``COMPLETED``
after trimming blanks and upper-casing.  The fact load itself is stricter and
takes rows stored exactly as ``COMPLETED`` on their day; the reconciliation
report shows the gap.

All aggregates are built-in and partial (map-side combine), so a hot payer
or account collapses to one row per task before any shuffle.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date, date_key, month_key, utc_day
from ledgerloom.functions.text import normalized_status, squeeze_upper
from ledgerloom.operators.relational import count_if, lookup_join
from ledgerloom.operators.staging import Staging
from ledgerloom.plans.facts import COMPLETED

SUM_TYPE = "decimal(38,2)"


def _by_payment(payments: DataFrame) -> DataFrame:
    """Co-locate each payment's rows once, so dedup and ranking share one shuffle."""
    return payments.repartition("payment_id")


def latest_payment_rows(payments: DataFrame) -> DataFrame:
    """Each payment's newest row (rows tied on ``last_update`` are copies)."""
    newest = Window.partitionBy("payment_id").orderBy(F.col("last_update").desc())
    return (_by_payment(payments).withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).drop("_rank"))


def completed_payments(payments: DataFrame) -> DataFrame:
    """Payments whose newest row is completed (status trimmed and upper-cased)."""
    return latest_payment_rows(payments).where(normalized_status("status") == COMPLETED)


def payment_latest_status(payments: DataFrame) -> DataFrame:
    """One row per payment: its newest state and how many distinct rows it has."""
    distinct_rows = _by_payment(payments).dropDuplicates()
    per_payment = Window.partitionBy("payment_id")
    newest = per_payment.orderBy(F.col("last_update").desc())
    ranked = (distinct_rows
              .withColumn("_rank", F.row_number().over(newest))
              .withColumn("versions", F.count(F.lit(1)).over(per_payment)))
    return ranked.where(F.col("_rank") == 1).select(
        "payment_id", "transaction_date", "account_id", "amount", "status",
        normalized_status("status").alias("final_status"), "last_update",
        F.col("versions").cast("bigint").alias("versions"))


def duplicate_payment_rows(payments: DataFrame) -> DataFrame:
    """(payment_id, last_update) pairs delivered more than once."""
    return (payments.groupBy("payment_id", "last_update")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_completed_payments(payments: DataFrame) -> DataFrame:
    """Completed payments whose first completion landed after their transaction day."""
    first = (payments.where(normalized_status("status") == COMPLETED)
             .groupBy("payment_id")
             .agg(F.min("last_update").alias("completed_at"),
                  F.min_by("transaction_date", "last_update").alias("transaction_date")))
    late = F.datediff(utc_day("completed_at"), F.col("transaction_date"))
    return (first.select("payment_id", "transaction_date", "completed_at",
                         late.cast("int").alias("days_late"))
            .where(F.col("days_late") > 0))


def payment_status_transitions(payments: DataFrame) -> DataFrame:
    """How payments move between stored statuses, and the longest time each move took."""
    rows = _by_payment(payments).dropDuplicates()
    order = Window.partitionBy("payment_id").orderBy("last_update")
    moves = (rows.select("payment_id", "last_update",
                         F.lag("status").over(order).alias("from_status"),
                         F.col("status").alias("to_status"),
                         F.lag("last_update").over(order).alias("_from_time"),
                         F.row_number().over(order).alias("_pos"))
             .where(F.col("_pos") > 1))
    delay = F.floor((F.unix_micros("last_update") - F.unix_micros("_from_time")) / 1_000_000)
    return (moves.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.max(delay).cast("bigint").alias("max_delay_seconds")))


def daily_payment_totals(payments: DataFrame) -> DataFrame:
    """Count, value and commission of completed payments per day, channel and type."""
    return (completed_payments(payments)
            .groupBy("transaction_date", "channel_id", "payment_type_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast(SUM_TYPE).alias("amount_sum"),
                 F.sum("commission").cast(SUM_TYPE).alias("commission_sum")))


def monthly_commission_by_branch(payments: DataFrame) -> DataFrame:
    """Monthly commission income and payment count per branch."""
    return (completed_payments(payments)
            .groupBy(month_key("transaction_date").alias("month"), "branch_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("commission").cast(SUM_TYPE).alias("commission_sum"),
                 F.count("commission").alias("commission_payments")))


def payments_by_counterparty_country(payments: DataFrame, partner_banks: DataFrame,
                                     reference_countries: DataFrame) -> DataFrame:
    """Monthly completed payments by the country of the counterparty's bank.

    Payments are aggregated per (month, bank) first, so the lookups run on a
    few rows per bank and month rather than on every payment.
    """
    per_bank = (completed_payments(payments)
                .groupBy(month_key("transaction_date").alias("month"), "counterparty_bank_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")))
    banks = partner_banks.select(F.col("bank_id").alias("_bank_id"), "country_id")
    with_country = lookup_join(per_bank, banks,
                               per_bank["counterparty_bank_id"] == banks["_bank_id"], "left")
    totals = (with_country.groupBy("month", "country_id")
              .agg(F.sum("_n").alias("payments"),
                   F.sum("_amount").cast(SUM_TYPE).alias("amount_sum")))
    names = reference_countries.select(F.col("country_id").alias("_cid"),
                                       F.trim("country_name").alias("country_name"))
    named = lookup_join(totals, names, totals["country_id"] == names["_cid"], "left")
    return named.select("month", "country_id", "country_name",
                        F.col("payments").cast("bigint").alias("payments"), "amount_sum")


def customer_payment_summary(payments: DataFrame) -> DataFrame:
    """Per paying customer: completed payments, value, first and last day, counterparties."""
    return (completed_payments(payments)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast(SUM_TYPE).alias("amount_sum"),
                 F.min("transaction_date").alias("first_date"),
                 F.max("transaction_date").alias("last_date"),
                 F.countDistinct(squeeze_upper("counterparty_account")).alias("counterparties")))


def top_payers_by_volume(payments: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by completed amount paid (ties by customer id)."""
    sums = (completed_payments(payments).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.sum("amount").cast(SUM_TYPE).alias("amount_sum"))
            .where(F.col("amount_sum").isNotNull()))
    order = [F.col("amount_sum").desc(), F.col("customer_id").asc()]
    best = sums.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "customer_id", "amount_sum")


def approx_distinct_counterparties(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct counterparty accounts paid per month."""
    return (completed_payments(payments)
            .groupBy(month_key("transaction_date").alias("month"))
            .agg(F.approx_count_distinct(squeeze_upper("counterparty_account"), rsd)
                 .alias("est_counterparties")))


def approx_payment_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of completed amounts per channel (GK sketch)."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (completed_payments(payments).where(F.col("amount").isNotNull())
            .groupBy("channel_id").agg(q.alias("_q"))
            .select("channel_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_counterparties(payments: DataFrame, share: float = 0.005) -> DataFrame:
    """Counterparty accounts receiving at least ``share`` of completed payments.

    Counts are exact (partial aggregation per counterparty); the threshold is
    derived from the total, one number collected to the driver.
    """
    paid = (completed_payments(payments)
            .select(squeeze_upper("counterparty_account").alias("counterparty"))
            .where(F.col("counterparty").isNotNull()))
    counts = Staging(payments.sparkSession, "counterparties").keep(
        paid.groupBy("counterparty").agg(F.count(F.lit(1)).alias("est_payments")))
    total = counts.agg(F.sum("est_payments")).first()[0] or 0
    threshold = max(1, math.ceil(share * total))
    return counts.where(F.col("est_payments") >= threshold)


def late_arrival_reload_days(payments: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Business days whose exactly-completed rows changed at or after ``cutoff``."""
    cutoff_ts = F.lit(cutoff)
    cutoff_day = F.lit(cutoff.date() if isinstance(cutoff, dt.datetime) else as_date(cutoff))
    late = payments.where((F.col("status") == COMPLETED) & (F.col("last_update") >= cutoff_ts)
                          & (F.col("transaction_date") < cutoff_day))
    return (late.groupBy(date_key("transaction_date").alias("date_id"))
            .agg(F.count(F.lit(1)).alias("late_rows")))


def payment_fact_reconciliation(payments: DataFrame) -> DataFrame:
    """Per day: rows the fact load takes versus payments completed under the lenient reading."""
    dated = payments.where(F.col("transaction_date").isNotNull())
    exact = F.col("status") == COMPLETED
    taken = (dated.groupBy("transaction_date")
             .agg(count_if(exact).alias("fact_rows"),
                  F.countDistinct(F.when(exact, F.col("payment_id"))).alias("fact_payments")))
    exact_days = dated.where(exact).select("payment_id", "transaction_date").distinct()
    done = (completed_payments(payments).where(F.col("transaction_date").isNotNull())
            .select("payment_id", "transaction_date"))
    missed = done.join(exact_days, ["payment_id", "transaction_date"], "left_anti")
    done_counts = done.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("completed_payments"))
    missed_counts = missed.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("missed_payments"))
    return (taken.join(done_counts, "transaction_date", "left")
            .join(missed_counts, "transaction_date", "left")
            .select("transaction_date", "fact_rows", "fact_payments",
                    F.coalesce("completed_payments", F.lit(0)).cast("bigint")
                    .alias("completed_payments"),
                    F.coalesce("missed_payments", F.lit(0)).cast("bigint").alias("missed_payments")))
