"""Dimension runs, reruns, the daily run and its log."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import pipelines
from ledgerloom.sources.tables import Sources
from ledgerloom.sources.warehouse import Warehouse


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def test_rerun_only_repeats_rows_that_arrive_closed(spark, sf001):
    src = Sources(spark, sf001)
    wh = _warehouse(spark)
    first = pipelines.load_dimensions(src, wh, "2025-01-01").sizes
    second = pipelines.load_dimensions(src, wh, "2025-01-01").sizes
    for name, (total, open_rows) in first.items():
        closed = total - open_rows
        assert second[name] == (total + closed, open_rows), name


def test_skip_repeated_closed_makes_reruns_idempotent(spark, sf001):
    src = Sources(spark, sf001)
    wh = _warehouse(spark)
    tables = ("dim_account", "dim_branch", "dim_employees", "dim_departments")
    first = pipelines.load_dimensions(src, wh, "2025-01-01", tables=tables,
                                      with_calendar=False).sizes
    again = pipelines.load_dimensions(src, wh, "2025-01-01", tables=tables, with_calendar=False,
                                      skip_repeated_closed=True).sizes
    assert again == first


def test_readers_ignore_runs_without_end(spark, sf001):
    src = Sources(spark, sf001)
    wh = _warehouse(spark)
    run = pipelines.load_dimensions(src, wh, "2025-01-01", tables=("dim_country",),
                                    with_calendar=False)
    # a run that wrote its table but never logged END stays invisible
    wh.write_dim("dim_country", wh.read_dim("dim_country").limit(1), "unfinished")
    assert wh.latest_run() == run.run_id
    assert wh.read_dim("dim_country").count() == run.sizes["dim_country"][0]


def test_daily_run_logs_five_rows(spark, sf001):
    src = Sources(spark, sf001)
    wh = _warehouse(spark)
    run_id = pipelines.daily_warehouse_run(src, wh, "2025-01-15")
    log = {(r["process_name"], r["status"]): r
           for r in wh.read_log().where(F.col("run_id") == run_id).collect()}
    assert set(log) == {("ETL LOAD", "START"), ("ETL LOAD", "END"),
                        ("fact_payments_daily_load", "SUCCESS"),
                        ("fact_loans_daily_load", "SUCCESS"),
                        ("fact_account_balance_daily_load", "SUCCESS")}
    assert log[("fact_loans_daily_load", "SUCCESS")]["details"] == "Loaded loan facts for 2025-01-14"
    n = log[("fact_account_balance_daily_load", "SUCCESS")]["records_processed"]
    assert log[("fact_account_balance_daily_load", "SUCCESS")]["details"] == (
        f"Loaded account balances for 2025-01-15 | Accounts: {n}")


def test_failed_step_stops_the_day(spark, sf001):
    wh = _warehouse(spark)

    class BrokenLoans(Sources):
        def __getattr__(self, table):
            if table == "loans":
                raise RuntimeError("loans unavailable")
            return Sources.__getattr__(self, table)

    with pytest.raises(pipelines.LoadError, match="Loan fact load failed: loans unavailable"):
        pipelines.daily_warehouse_run(BrokenLoans(spark, sf001), wh, "2025-01-15")
    statuses = {(r["process_name"], r["status"]) for r in wh.read_log().collect()}
    assert ("fact_loans_daily_load", "FAILED") in statuses
    assert not any(p == "fact_account_balance_daily_load" for p, _ in statuses)


def test_consistent_code_ids_agree_with_customer_rows(spark, sf001):
    src = Sources(spark, sf001)
    wh = _warehouse(spark)
    tables = ("dim_customer_type", "dim_risk_category", "dim_customer")
    pipelines.load_dimensions(src, wh, "2025-01-01", tables=tables, with_calendar=False,
                              consistent_code_ids=True)
    types = {r[0] for r in wh.read_dim("dim_customer_type").select("customer_type_id").collect()}
    risks = {r[0] for r in wh.read_dim("dim_risk_category").select("risk_category_id").collect()}
    assert types <= {0, 1, 2, 3} and risks <= {0, 1, 2, 3, 4}
    assert wh.read_dim("dim_customer_type").count() == len(types)
    used = wh.read_dim("dim_customer").select("customer_type_id", "risk_category_id").distinct()
    assert all(t in types and r in risks for t, r in used.collect())


def test_close_on_end_date_closes_terminated_employees(spark, sf001):
    wh = _warehouse(spark)

    class NotYetTerminated(Sources):
        def __getattr__(self, table):
            df = Sources.__getattr__(self, table)
            if table == "employees":
                return df.withColumn("termination_date", F.lit(None).cast("date"))
            return df

    pipelines.load_dimensions(NotYetTerminated(spark, sf001), wh, "2025-01-01",
                              tables=("dim_employees",), with_calendar=False)
    src = Sources(spark, sf001)
    terminated = src.employees.where(F.col("termination_date").isNotNull()).count()
    assert terminated > 0
    pipelines.load_dimensions(src, wh, "2025-02-01", tables=("dim_employees",),
                              with_calendar=False, close_on_end_date=True)
    dim = wh.read_dim("dim_employees")
    expired = dim.where((F.col("valid_from") == F.lit("2025-01-01").cast("date"))
                        & (F.col("valid_until") == F.lit("2025-01-31").cast("date"))).count()
    assert expired == terminated
    plain = _warehouse(spark)
    pipelines.load_dimensions(NotYetTerminated(spark, sf001), plain, "2025-01-01",
                              tables=("dim_employees",), with_calendar=False)
    pipelines.load_dimensions(src, plain, "2025-02-01", tables=("dim_employees",),
                              with_calendar=False)
    assert plain.read_dim("dim_employees").count() == src.employees.count()
