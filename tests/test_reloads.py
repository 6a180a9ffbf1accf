"""Loads that repeat, cover part of the tables or days, or find a day empty; with expected rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import facts, models, pipelines, portfolio
from ledgerloom.sources.schemas import source_schema
from ledgerloom.sources.tables import Sources
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.payments import PaymentStream

UTC = dt.timezone.utc


def table(spark, name: str, *rows: dict):
    schema = source_schema(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def payment(number: int, day: dt.date, landed: dt.datetime | None = None, **more) -> dict:
    return {"payment_id": number, "transaction_date": day, "status": "COMPLETED",
            "last_update": landed or dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)} | more


def warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def test_a_run_over_one_table_keeps_the_others(spark, sf001):
    src, wh = Sources(spark, sf001), warehouse(spark)
    load = lambda day, *tables: pipelines.load_dimensions(src, wh, day, tables=tables, with_calendar=False).sizes
    first = load("2025-01-01", "dim_country", "dim_bank")
    load("2025-01-02", "dim_country")
    assert wh.read_dim("dim_bank").count() == first["dim_bank"][0]
    assert load("2025-01-03", "dim_country", "dim_bank") == first


def test_code_tables_give_names_and_ids_in_use_are_added(spark, sf001):
    wh = warehouse(spark)
    pipelines.load_dimensions(Sources(spark, sf001), wh, "2025-01-01", with_calendar=False,
                              tables=("dim_pmnt_channel", "dim_pmnt_type", "dim_interest_type"))
    names = dict(wh.read_dim("dim_pmnt_type").select("pmnt_type_id", "pmnt_type_name").collect())
    assert names[6] == "Payment type 6" and names[1] != "Payment type 1"
    assert wh.read_dim("dim_pmnt_channel").count() == 6 and wh.read_dim("dim_interest_type").count() == 5


def test_a_failed_dimension_run_is_logged(spark):
    wh = warehouse(spark)
    with pytest.raises(pipelines.LoadError, match="Dimension load failed"):
        pipelines.load_dimensions(Sources(spark, "/tmp/no-such-folder"), wh, "2025-01-01")
    assert [r["status"] for r in wh.read_log().orderBy("created_at").collect()] == ["START", "FAILED"]


def test_balance_range_equals_single_days(spark):
    day = lambda n: dt.date(2025, 1, n)
    accounts = table(spark, "bank_accounts",
                     {"account_id": 1, "opening_date": day(2), "closing_date": day(4)},
                     {"account_id": 2, "opening_date": day(5), "closing_date": day(3)},     # closes before it opens
                     {"account_id": 3, "opening_date": dt.date(2020, 1, 1)},
                     {"account_id": 4, "opening_date": None})
    rest = [table(spark, "loans", {"account_id": 3}, {"account_id": 3}), table(spark, "deposits"),
            table(spark, "account_types", {"account_type_id": 1, "type_category": "LOAN"})]
    rows = lambda *days: [tuple(r) for r in facts.fact_account_balance(accounts, *rest, *days)
                          .select("date_id", "account_id").collect()]
    single = [r for n in range(1, 7) for r in rows(day(n))]
    assert sorted(rows(day(1), day(6))) == sorted(single)
    assert sorted(single) == sorted([(20250100 + n, 1) for n in (2, 3, 4)] + 2 * [(20250100 + n, 3) for n in range(1, 7)])


def test_payment_days_that_became_empty_lose_their_rows(spark):
    wh, banks = warehouse(spark), table(spark, "partner_banks")
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    before = SimpleNamespace(payments=table(spark, "payments", payment(1, first), payment(2, second)), partner_banks=banks)
    after = SimpleNamespace(payments=table(spark, "payments", payment(1, first)), partner_banks=banks)
    assert pipelines.backfill_fact_payments(before, wh, first, second) == {first: 1, second: 1}
    assert pipelines.backfill_fact_payments(after, wh, first, second) == {first: 1, second: 0}
    nothing = warehouse(spark)
    assert pipelines.load_fact_payments(after, nothing, second) == 0
    assert pipelines.fact_rows_between(nothing, "fact_payments", second, second, ["payment_id"]).count() == 0


def test_empty_balance_days_fail_on_a_rerun_too(spark):
    wh, day = warehouse(spark), dt.date(2025, 1, 1)
    tables = lambda opened: SimpleNamespace(
        bank_accounts=table(spark, "bank_accounts", {"account_id": 1, "opening_date": opened}), loans=table(spark, "loans"),
        deposits=table(spark, "deposits"), account_types=table(spark, "account_types"))
    next_day = day + dt.timedelta(days=1)
    pipelines.backfill_account_balances(tables(day), wh, day, next_day)
    with pytest.raises(pipelines.LoadError, match="2025-01-01$"):
        pipelines.backfill_account_balances(tables(next_day), wh, day, next_day)


def test_stream_keeps_late_payments_and_odd_dates(spark):
    scratch = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    stream = PaymentStream(spark, f"{scratch}/job")
    feb = dt.date(2025, 2, 20)
    batches = [[payment(1, feb, amount=Decimal(1)), payment(2, dt.date(2099, 1, 1), amount=Decimal(2))],
               [payment(3, dt.date(2025, 3, 30), amount=Decimal(4))],
               [payment(4, feb, dt.datetime(2025, 3, 31, tzinfo=UTC), amount=Decimal(8)),
                payment(1, feb, dt.datetime(2025, 3, 31, tzinfo=UTC), amount=Decimal(16))]]
    for rows in batches:        # a restart for each
        table(spark, "payments", *rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in/payments.parquet")
        stream.run(f"{scratch}/in").awaitTermination()
    assert stream.completed_payments(table(spark, "partner_banks")).count() == 4
    totals = {r["transaction_date"]: (r["payments"], int(r["amount_sum"])) for r in stream.daily_totals().collect()}
    assert totals == {feb: (2, 24), dt.date(2099, 1, 1): (1, 2), dt.date(2025, 3, 30): (1, 4)}


def test_loan_model_scores_after_a_fact_load(spark, sf001):
    src = Sources(spark, sf001)
    pipelines.load_fact_loans(src, warehouse(spark), "2025-01-15")
    features = models.loan_features(src.loans, src.bank_accounts, src.crm_customers, src.branches)
    scores = models.loan_delinquency_scores(features).collect()
    assert len(scores) == src.loans.where("loan_id % 5 = 0").count() and all(0 <= r["score"] <= 1 for r in scores)


def test_a_negative_past_due_amount_hides_nothing(spark):
    loans = table(spark, "loans", {"loan_id": 1, "principal_past_due": Decimal(-5), "interest_past_due": Decimal(1)}, {"loan_id": 2},
                  {"loan_id": 3, "principal_past_due": Decimal(1), "interest_past_due": None})
    assert [r[0] for r in loans.where(portfolio.is_delinquent()).orderBy("loan_id").select(F.col("loan_id")).collect()] == [1, 3]
