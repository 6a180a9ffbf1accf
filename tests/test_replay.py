"""The one-pass customer history replay equals running one merge per load day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.plans import customers, history
from ledgerloom.sources.schemas import source_schema
from ledgerloom.sources.tables import Sources
from tests.compare import assert_same_rows


def _ts(day: str, hour: int = 12) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=dt.timezone.utc)


def _row(cid, last, risk="LOW", kyc="2024-01-05", name="Ana", city="Iasi", postal="700001"):
    return (cid, name, "Pop", "1800101221144", "INDIVIDUAL", risk, kyc, 10, 1, "IS", city,
            "Str", "1", None, None, postal, last)


def _crafted(spark):
    rows = [
        # 1: changes risk, then only the postal code (untracked), then risk again
        _row(1, _ts("2024-01-01")), _row(1, _ts("2024-01-03"), risk="HIGH"),
        _row(1, _ts("2024-01-05"), risk="HIGH", postal="700002"),
        _row(1, _ts("2024-01-07"), risk="MEDIUM"),
        # 2: newest image has a bad KYC date, so the earlier open row stays
        _row(2, _ts("2024-01-01")), _row(2, _ts("2024-01-04"), kyc="2024-02-30"),
        # 3: two differing images at the same instant, reinserted every later load day
        _row(3, _ts("2024-01-02"), risk="LOW"), _row(3, _ts("2024-01-02"), risk="HIGH"),
        # 3 then settles on one of the tied values
        _row(3, _ts("2024-01-06"), risk="HIGH"),
        # 4: two images on one day, only the later one is staged; an exact copy too
        _row(4, _ts("2024-01-03", 8), risk="LOW"), _row(4, _ts("2024-01-03", 20), risk="HIGH"),
        _row(4, _ts("2024-01-03", 20), risk="HIGH"),
        # 5: first image is bad, then a good one
        _row(5, _ts("2024-01-02"), kyc="05.03.2024"), _row(5, _ts("2024-01-05")),
        # 6: bad image tied with a good one at the same instant
        _row(6, _ts("2024-01-04"), kyc=" 2024-01-01"), _row(6, _ts("2024-01-04"), risk="HIGH"),
    ]
    return spark.createDataFrame(rows, source_schema("crm_customers"))


def _sequential(crm):
    days = [r["load_date"] for r in customers.load_days(crm).collect()]
    return customers.replay_sequentially(crm, days)


def test_replay_equals_sequential_loads_on_crafted_images(spark):
    crm = _crafted(spark)
    assert_same_rows(customers.customer_history_replay(crm).collect(),
                     _sequential(crm).collect(), "crafted")


def test_tied_images_are_reinserted_every_load_day(spark):
    crm = _crafted(spark).where(F.col("customer_id") == 3)
    history = customers.customer_history_replay(crm).where(F.col("risk_category_id") == 1)
    starts = sorted(r["valid_from"] for r in history.collect())
    # load days: 2024-01-03 (first load of the tie) and 2024-01-07 (the settling image)
    assert starts == [dt.date(2024, 1, 3)]


def _in_force(rows, day):
    return [r for r in rows if r["valid_from"] <= day <= r["valid_until"]]


def test_history_as_of_equals_interval_check_on_every_day(spark):
    crm = _crafted(spark)
    replayed = customers.customer_history_replay(crm)
    rows = replayed.collect()
    day = dt.date(2023, 12, 30)
    while day <= dt.date(2024, 1, 12):
        assert_same_rows(history.customer_history_as_of(replayed, day.isoformat()).collect(),
                         _in_force(rows, day), f"as of {day}")
        day += dt.timedelta(days=1)


def test_history_as_of_on_source_tables(spark, sf001):
    crm = Sources(spark, sf001).crm_customers
    replayed = customers.customer_history_replay(crm).cache()
    rows = replayed.collect()
    for day in (dt.date(2024, 7, 1), dt.date(2025, 3, 31)):
        got = history.customer_history_as_of(replayed, day.isoformat()).collect()
        assert_same_rows(got, _in_force(rows, day), f"as of {day}")
    replayed.unpersist()
