"""Queries without exact SQL: approximate answers within their bounds, model quality, checks."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.operators import scd2
from ledgerloom.plans import history, models
from ledgerloom.sources.tables import Sources
from tests.conftest import data_root, duck_views

LATEST = """WITH latest AS (SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) = 1),
completed AS (SELECT * FROM latest WHERE upper(trim(status)) = 'COMPLETED')"""


def test_distinct_counterparties_within_five_percent(spark, sf01):
    exact = dict(duck_views(sf01).sql(LATEST + """
        SELECT CAST(year(transaction_date) * 100 + month(transaction_date) AS INTEGER),
               count(DISTINCT upper(regexp_replace(counterparty_account, '\\s+', '', 'g')))
        FROM completed GROUP BY 1""").fetchall())
    est = {r[0]: r[1] for r in jobs.run_approx_distinct_counterparties(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * max(n, 1), (month, est[month], n)


def test_quantiles_within_rank_error(spark, sf01):
    amounts = {}
    for channel, amount in duck_views(sf01).sql(LATEST + """
            SELECT channel_id, CAST(amount AS DOUBLE) FROM completed WHERE amount IS NOT NULL""").fetchall():
        amounts.setdefault(channel, []).append(amount)
    got = {r["channel_id"]: r for r in jobs.run_approx_payment_amount_quantiles(spark, sf01).collect()}
    assert got.keys() == amounts.keys()
    for channel, values in amounts.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[channel][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (channel, col)


def test_heavy_counterparties_bounds(spark, sf01):
    rows = duck_views(sf01).sql(LATEST + """
        SELECT upper(regexp_replace(counterparty_account, '\\s+', '', 'g')) AS cp, count(*)
        FROM completed WHERE counterparty_account IS NOT NULL GROUP BY 1""").fetchall()
    total = sum(n for _, n in rows)
    exact = dict(rows)
    got = {r[0]: r[1] for r in jobs.run_approx_heavy_counterparties(spark, sf01).collect()}
    for cp, n in exact.items():
        if n >= 0.005 * total:
            assert cp in got and abs(got[cp] - n) <= 0.1 * n
        if n < 0.004 * total:
            assert cp not in got


def test_delinquency_model_ranks_held_out_loans(spark):
    # sf0.01 holds only 72 held-out loans; the bound is checked on the larger tables
    src = Sources(spark, os.path.join(data_root(), "sf0.1"))
    features = models.loan_features(src.loans, src.bank_accounts, src.crm_customers, src.branches)
    scores = models.loan_delinquency_scores(features)
    labelled = scores.join(features.select("loan_id", "label"), "loan_id")
    assert labelled.where("loan_id % 5 <> 0").count() == 0
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert models.roc_auc(labelled) >= 0.70


def test_anomaly_scores_cover_every_payment(spark, sf001):
    src = Sources(spark, sf001)
    scored = models.payment_anomaly_scores(src.payments)
    assert scored.count() == src.payments.select("payment_id").distinct().count()
    assert scored.select("payment_id").distinct().count() == scored.count()


def test_an_outlier_has_the_highest_anomaly_score(spark):
    day = dt.date(2025, 1, 15)
    rows = [(i, day, 1 + i % 2, 1 + i % 2, 100.0 + i % 7, "RO01", "PENDING" if i % 3 else "COMPLETED",
             dt.datetime(2025, 1, 15)) for i in range(60)]
    rows[31] = (31, day, 2, 2, 90_000.0, "RO01", "FAILED", dt.datetime(2025, 1, 15))
    rows.append((5, day, 2, 2, 90_000.0, "RO01", "PENDING", dt.datetime(2025, 1, 14)))   # an older row
    made = spark.createDataFrame(rows, "payment_id bigint, transaction_date date, customer_id bigint, "
                                 "account_id bigint, amount double, counterparty_account string, "
                                 "status string, last_update timestamp")
    got = models.payment_anomaly_scores(made).orderBy("score", ascending=False).collect()
    assert len(got) == 60 and got[0]["payment_id"] == 31 and got[0]["score"] > 2 * got[1]["score"]


def test_segments_give_one_segment_per_customer(spark, sf001):
    seg = jobs.run_customer_segments(spark, sf001)
    assert seg.count() == Sources(spark, sf001).crm_customers.select("customer_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(models.SEGMENTS)


def test_integrity_check_on_crafted_history(spark):
    open_end, d = dt.date(9999, 12, 31), dt.date
    rows = [(1, d(2024, 1, 1), open_end), (1, d(2024, 2, 1), open_end),
            (2, d(2024, 1, 1), d(2024, 1, 31)), (2, d(2024, 1, 31), d(2024, 3, 1)),
            (2, d(2024, 5, 1), d(2024, 4, 1)),
            (3, d(2024, 1, 1), d(2024, 1, 31)), (3, d(2024, 2, 1), open_end)]
    hist = spark.createDataFrame(rows, f"customer_id bigint, {scd2.VALID_FROM} date, {scd2.VALID_UNTIL} date")
    got = sorted(tuple(r) for r in history.scd2_integrity_check(hist).collect())
    assert got == [(1, "MULTIPLE_OPEN", 2), (1, "OVERLAP", 2), (2, "INVERTED", 1), (2, "OVERLAP", 2)]
