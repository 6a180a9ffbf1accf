"""Facts joined to valid dimension versions, against a nested loop; and the inactivity model."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.operators.validity import join_valid_versions
from ledgerloom.plans.inactivity import inactivity_scores
from ledgerloom.plans.models import roc_auc
from ledgerloom.plans.payments import completed_payments

OPEN = dt.date(9999, 12, 31)


@pytest.mark.parametrize("seed", range(3))
def test_valid_versions_equal_a_nested_loop(spark, seed):
    draw = random.Random(seed)
    day = lambda: dt.date(2025, 1, 1) + dt.timedelta(days=draw.randrange(120))
    facts = [(n, draw.choice([1, 2, 3, None]), draw.choice([day(), day(), day(), None])) for n in range(80)]
    facts += facts[:5]
    versions = [(draw.choice([1, 2, None]), f"v{n}", day() - dt.timedelta(days=draw.choice([0, 400])), draw.choice([day(), OPEN]))
                for n in range(25)]
    want = []
    for n, key, on in facts:
        valid = [v for k, v, a, b in versions if key is not None and k == key and on and a <= on <= b]
        want += [(n, key, on, v) for v in valid or [None]]
    got = join_valid_versions(spark.createDataFrame(facts, "n long, k long, on date"),
                              spark.createDataFrame(versions, "key long, v string, valid_from date, valid_until date"),
                              "k", "key", "on", dt.date(2025, 1, 1), dt.date(2025, 4, 30))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_no_payment_is_lost_and_columns_keep_their_order(spark, sf001):
    wide = jobs.run_fact_payments_with_dimensions(spark, sf001)
    facts = jobs.run_backfill_fact_payments(spark, sf001)
    assert wide.columns == [*facts.columns, "year", "monnr", "quartertxt", "iseom", "customer_type_id", "risk_category_id",
                            "nationality_id", "account_iban", "currency_id", "bank_name", "swift_code"]
    assert wide.select(facts.columns).distinct().count() == facts.distinct().count()
    assert wide.where("customer_type_id IS NOT NULL AND account_iban IS NOT NULL AND bank_name IS NOT NULL").count() > 0


def test_inactive_payers_score_higher_and_later_rows_change_nothing(spark, sf01):
    payments, accounts, people = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("payments", "bank_accounts", "crm_customers"))
    month = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    scores = inactivity_scores(payments, accounts, people, "2025-03-01")
    active = (completed_payments(payments).where(F.trunc("transaction_date", "month") == F.lit(month.date()))
              .select("account_id", F.lit(1).alias("paid")).distinct())
    labelled = scores.join(active, "account_id", "left").withColumn("label", F.col("paid").isNull().cast("double"))
    assert roc_auc(labelled) >= 0.66
    known = payments.where(F.col("last_update") < F.lit(month))
    rounded = lambda df: {(r[0], round(r[1], 9)) for r in df.collect()}
    assert rounded(inactivity_scores(known, accounts, people, "2025-03-01")) == rounded(scores)
