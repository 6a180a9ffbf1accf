"""The type-2 merge on hand-written histories, and its properties on real tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerloom.operators import scd2
from ledgerloom.plans import customers, dimensions
from ledgerloom.sources.tables import Sources

OPEN = dt.date(9999, 12, 31)
D0 = dt.date(2025, 1, 1)
D = dt.date(2025, 3, 1)
EXPIRED = dt.date(2025, 2, 28)
SCHEMA = "country_id int, country_name string, valid_from date, valid_until date"


def _merge(spark, target, staged):
    history = spark.createDataFrame(target, SCHEMA)
    stage = scd2.stage(spark.createDataFrame(staged, "country_id int, country_name string"), D)
    return scd2.scd2_merge(history, stage, ["country_id"], ["country_name"], D)


def test_merge_case_table(spark):
    target = [
        (1, "A", D0, OPEN), (2, "A", D0, OPEN), (3, None, D0, OPEN), (4, None, D0, OPEN),
        (5, "A", D0, OPEN), (6, "A", dt.date(2024, 1, 1), dt.date(2024, 6, 30)), (8, "A", D0, OPEN),
    ]
    staged = [(1, "A"), (2, "B"), (3, None), (4, "B"), (6, "A"), (7, "A"), (8, "A"), (8, "B"),
              (None, "A")]
    got = sorted(_merge(spark, target, staged).collect(),
                 key=lambda r: (r[0] is None, r[0] or 0, r[2], r[1] or ""))
    want = [
        (1, "A", D0, OPEN),
        (2, "A", D0, EXPIRED), (2, "B", D, OPEN),
        (3, None, D0, OPEN),
        (4, None, D0, EXPIRED), (4, "B", D, OPEN),
        (5, "A", D0, OPEN),
        (6, "A", dt.date(2024, 1, 1), dt.date(2024, 6, 30)), (6, "A", D, OPEN),
        (7, "A", D, OPEN),
        (8, "A", D0, EXPIRED), (8, "A", D, OPEN), (8, "B", D, OPEN),
        (None, "A", D, OPEN),
    ]
    assert [tuple(r) for r in got] == want
    assert sum(1 for r in got if r[3] == OPEN) == 10


def test_null_key_is_inserted_on_every_rerun(spark):
    first = _merge(spark, [], [(None, "A")])
    again = scd2.scd2_merge(first, scd2.stage(
        spark.createDataFrame([(None, "A")], "country_id int, country_name string"), D),
        ["country_id"], ["country_name"], D)
    assert again.count() == 2


def test_untracked_change_makes_no_version(spark):
    schema = "k int, tracked string, untracked string, valid_from date, valid_until date"
    history = spark.createDataFrame([(1, "x", "old", D0, OPEN)], schema)
    staged = scd2.stage(spark.createDataFrame([(1, "x", "new")], "k int, tracked string, untracked string"), D)
    merged = scd2.scd2_merge(history, staged, ["k"], ["tracked"], D).collect()
    assert [tuple(r) for r in merged] == [(1, "x", "old", D0, OPEN)]


def test_rerun_changes_nothing_for_open_rows(spark, sf001):
    src = Sources(spark, sf001)
    staged = dimensions.stage_dim_country(src.reference_countries, D0)
    once = scd2.scd2_merge(None, staged, ["country_id"], ["country_name"], D0)
    twice = scd2.scd2_merge(once, dimensions.stage_dim_country(src.reference_countries, D),
                            ["country_id"], ["country_name"], D)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_replay_properties_on_real_customers(spark, sf01):
    """At most one open row per customer, unless the customer has tied differing images."""
    crm = Sources(spark, sf01).crm_customers
    history = customers.customer_history_replay(crm)
    open_counts = (history.where(F.col("valid_until") == F.lit(OPEN))
                   .groupBy("customer_id").count().where("count > 1"))
    tied = (crm.distinct().groupBy("customer_id", "last_update").count().where("count > 1")
            .select("customer_id").distinct())
    assert open_counts.join(tied, "customer_id", "left_anti").count() == 0
    assert history.where(F.col("valid_until") < F.col("valid_from")).count() == 0


def test_one_pass_equals_expiring_and_then_inserting(spark):
    draw, d1, d2 = random.Random(8), dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    pick = lambda *v: draw.choice(v)
    schema = "k long, a string, b int, other int, valid_from date, valid_until date"
    old = [(pick(*range(12), None), pick("x", "y", None), pick(1, None), n, d1, pick(OPEN, OPEN, d1, None)) for n in range(60)]
    new = [(pick(*range(15), None), pick("x", "y", None), pick(1, None), n, d2, pick(OPEN, OPEN, d2)) for n in range(25)]
    history, staged = (spark.createDataFrame(rows, schema) for rows in (old, new))
    expired, survivors = scd2.scd2_expire(history, staged, ["k"], ["a", "b"], d2)
    steps = (scd2.closed_rows(history).unionByName(expired.select(history.columns)).unionByName(survivors)
             .unionByName(scd2.scd2_insert(staged, survivors, ["k"])))
    merged = scd2.scd2_merge(history, staged, ["k"], ["a", "b"], d2)
    assert sorted(map(str, merged.collect())) == sorted(map(str, steps.collect()))


def test_staged_rows_are_read_once(spark):
    staged = scd2.stage(spark.range(3, 98765).withColumn("v", F.lit(1)), "2025-02-01")
    history = scd2.stage(spark.range(10).withColumn("v", F.lit(2)), "2025-01-01")
    plan = scd2.scd2_merge(history, staged, ["id"], ["v"], "2025-02-01")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (3, 98765") == 1
