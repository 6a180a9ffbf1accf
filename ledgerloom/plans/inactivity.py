"""Predicts which paying accounts will make no payment in the coming month.

The model learns from past months: for each of them, features come from the rows that
had landed before it began, and the label from the payments of that month.  So it is
trained on what a prediction knows, and nothing that lands later can change a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date, day_start
from ledgerloom.functions.text import normalized_status
from ledgerloom.operators.staging import Staging
from ledgerloom.plans.facts import COMPLETED
from ledgerloom.plans.models import linear_score

TRAINING_MONTHS = 3
WINDOWS = (30, 60, 90, 180)
BUSINESS_TYPES = ("SME", "CORPORATE", "NON_PROFIT")


def month_before(day: dt.date, months: int) -> dt.date:
    """The first day of the month ``months`` before that of ``day``."""
    number = day.year * 12 + day.month - 1 - months
    return dt.date(number // 12, number % 12 + 1, 1)


def payer_features(payments: DataFrame, bank_accounts: DataFrame, crm_customers: DataFrame,
                   days: list[dt.date]) -> DataFrame:
    """One row per day and account with a payment completed by then, from rows landed before that day.

    Each payment counts with its newest row of the time.  Of an account only what was known at its
    opening is used, of a customer the newest type landed by then.
    """
    known = F.explode(F.filter(F.array(*(F.lit(d) for d in days)), lambda d: F.col("last_update") < F.to_timestamp(d)))
    paid = (payments.select(known.alias("day"), "payment_id", "account_id", "transaction_date", "amount", "status", "last_update")
            .groupBy("day", "payment_id").agg(F.max_by(F.struct("account_id", "transaction_date", "amount", "status"),
                                                       "last_update").alias("p"))
            .select("day", "p.*").where(normalized_status("status") == COMPLETED))
    age = F.datediff("day", "transaction_date")
    activity = paid.groupBy("day", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(age).alias("since_last"), F.max(age).alias("since_first"),
        F.countDistinct(F.trunc("transaction_date", "month")).alias("months"),
        F.avg(F.log1p(F.abs(F.coalesce(F.col("amount").cast("double"), F.lit(0.0))))).alias("log_amount"),
        *(F.count(F.when(age <= w, 1)).alias(f"n_{w}") for w in WINDOWS))
    types = (crm_customers.select(known.alias("_day"), F.col("customer_id").alias("_customer"), "customer_type", "last_update")
             .groupBy("_day", "_customer")
             .agg(F.max(F.struct("last_update", F.upper(F.trim("customer_type")).alias("type")))["type"].alias("type")))
    accounts = bank_accounts.select(F.col("account_id").alias("_account"), F.col("customer_id").alias("_owner"),
                                    "opening_date", "account_type_id")
    rows = (activity.join(accounts, F.col("account_id") == F.col("_account"), "left")
            .join(types, (F.col("day") == F.col("_day")) & (F.col("_owner") == F.col("_customer")), "left"))
    log = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double")).alias(c)
    return rows.select(
        "day", "account_id", log("n"), log("since_last"), log("since_first"), log("months"),
        F.coalesce("log_amount", F.lit(0.0)).alias("log_amount"), *(log(f"n_{w}") for w in WINDOWS),
        (F.col("n") / F.greatest(F.col("since_first"), F.lit(30))).alias("rate"),
        F.coalesce(F.col("type").isin(*BUSINESS_TYPES), F.lit(False)).cast("double").alias("business"),
        F.log1p(F.greatest(F.coalesce(F.datediff("day", "opening_date"), F.lit(0)), F.lit(0)).cast("double")).alias("account_age"),
        *((F.coalesce("account_type_id", F.lit(0)) == t).cast("double").alias(f"type_{t}") for t in range(1, 8)))


def inactivity_scores(payments: DataFrame, bank_accounts: DataFrame, crm_customers: DataFrame, month) -> DataFrame:
    """``(account_id, score)`` for accounts with a payment completed before ``month``, its first day.

    ``score`` lies between 0 and 1; higher means that a month without payments is more likely.
    """
    today = as_date(month)
    payments, crm_customers = (t.where(F.col("last_update") < day_start(today)) for t in (payments, crm_customers))
    past = [month_before(today, k) for k in range(1, TRAINING_MONTHS + 1)]
    rows = payer_features(payments, bank_accounts, crm_customers, [today, *past])
    names = [c for c in rows.columns if c not in ("day", "account_id")]
    newest = payments.groupBy("payment_id").agg(F.max_by(F.struct("account_id", "transaction_date", "status"), "last_update").alias("p"))
    active = (newest.select("p.*").where(normalized_status("status") == COMPLETED)
              .select(F.col("account_id").alias("_active"), F.trunc("transaction_date", "month").alias("_month")).distinct())
    labelled = rows.join(active, (F.col("account_id") == F.col("_active")) & (F.col("day") == F.col("_month")), "left")
    ready = Staging(payments.sparkSession, "inactivity").keep(
        VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
        .select("day", "account_id", "features", F.col("_active").isNull().cast("double").alias("label")))
    training = ready.where(F.col("day") < F.lit(today))
    scored = ready.where(F.col("day") == F.lit(today))
    if training.select("label").distinct().count() < 2:      # nothing to learn from
        return scored.select("account_id", F.lit(0.5).alias("score"))
    model = LogisticRegression(maxIter=100, regParam=0.001).fit(training)
    return scored.select("account_id", linear_score(model).alias("score"))
