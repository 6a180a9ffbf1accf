"""Runnable jobs: each takes a Spark session and the folder of source tables.

Every job reads the bank's source tables from ``source_dir`` (one Parquet
dataset per table) and returns a DataFrame.  Jobs that write (dimension and
fact loads, backfills, streams) use a fresh warehouse folder below the
session's shared checkpoint folder and return what they wrote, read back from
the warehouse.  Business dates default to the dates the warehouse team uses
for its regression runs and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date
from ledgerloom.plans import (counterparties, customers, dimensions, facts, history, inactivity, masking, models, networks,
                              payments, pipelines, portfolio, quality, statements, tracing)
from ledgerloom.session import apply_job_conf, ensure_checkpoint_dir, new_work_dir
from ledgerloom.sources.tables import Sources
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.customers import CustomerHistoryStream
from ledgerloom.streaming.payments import PaymentStream

FIRST_LOAD = "2025-01-01"
SECOND_LOAD = "2025-02-01"
BUSINESS_DAY = "2025-01-15"
QUARTER_END = "2025-03-31"
PAYMENT_HISTORY = ("2024-07-01", "2025-03-31")
BALANCE_MONTH = ("2025-01-01", "2025-01-31")
SUSPECT_ACCOUNT, SUSPECT_SINCE = 7100000017, "2025-01-01"
INACTIVITY_MONTH = "2025-03-01"
LATE_CUTOFF = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    apply_job_conf(spark)
    return Sources(spark, source_dir)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"))


# --- dimensions ---------------------------------------------------------------

def _first_load(spark: SparkSession, source_dir: str, table: str, load_date=FIRST_LOAD) -> DataFrame:
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    run = pipelines.load_dimensions(src, wh, load_date, tables=(table,), with_calendar=False)
    return wh.read_dim(table, run.run_id)


def run_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the calendar as a full table and check every payment day falls on one key."""
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    calendar = dimensions.dim_date(spark)
    run_id = "calendar"
    wh.write_dim("dim_date", calendar, run_id, open_col=None)
    published = wh.read_dim("dim_date", run_id)
    lo, hi = as_date(dimensions.CALENDAR_START), as_date(dimensions.CALENDAR_END)
    days = (src.payments.select("transaction_date")
            .where(F.col("transaction_date").between(F.lit(lo), F.lit(hi)))
            .groupBy("transaction_date").agg(F.count(F.lit(1)).alias("_rows")))
    keys = published.groupBy("date").agg(F.count(F.lit(1)).alias("_keys"))
    unmatched = (days.join(keys, days["transaction_date"] == keys["date"], "left")
                 .where(F.coalesce(F.col("_keys"), F.lit(0)) != 1).limit(1).count())
    if unmatched:
        raise ValueError("a payment transaction date does not match exactly one calendar day")
    return published


def run_dim_address(spark, source_dir):
    return _first_load(spark, source_dir, "dim_address")


def run_dim_country(spark, source_dir):
    return _first_load(spark, source_dir, "dim_country")


def run_dim_customer_type(spark, source_dir):
    """All codes of the customer source; a dimension run leaves out those of quarantined rows."""
    return dimensions.stage_dim_customer_type(run_customer_source_as_of(spark, source_dir), FIRST_LOAD)


def run_dim_risk_category(spark, source_dir):
    """All codes of the customer source; a dimension run leaves out those of quarantined rows."""
    return dimensions.stage_dim_risk_category(run_customer_source_as_of(spark, source_dir), FIRST_LOAD)


def run_dim_employees(spark, source_dir):
    return _first_load(spark, source_dir, "dim_employees")


def run_dim_branch(spark, source_dir):
    return _first_load(spark, source_dir, "dim_branch")


def run_dim_bank(spark, source_dir):
    return _first_load(spark, source_dir, "dim_bank")


def run_dim_departments(spark, source_dir):
    return _first_load(spark, source_dir, "dim_departments")


def run_dim_currency(spark, source_dir):
    return _first_load(spark, source_dir, "dim_currency")


def run_dim_customer(spark, source_dir):
    return _first_load(spark, source_dir, "dim_customer")


def run_dim_account(spark, source_dir):
    return _first_load(spark, source_dir, "dim_account")


def run_dim_pmnt_channel(spark, source_dir):
    return _first_load(spark, source_dir, "dim_pmnt_channel")


def run_dim_pmnt_type(spark, source_dir):
    return _first_load(spark, source_dir, "dim_pmnt_type")


def run_dim_interest_type(spark, source_dir):
    return _first_load(spark, source_dir, "dim_interest_type")


def run_customer_source_as_of(spark, source_dir, load_date=FIRST_LOAD):
    return customers.customer_source_as_of(_sources(spark, source_dir).crm_customers, load_date)


def run_quarantine_customer_rows(spark, source_dir):
    """Every customer row with an unparseable KYC date, written as its own table."""
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    wh.write_quarantine("crm_customers_all", customers.quarantine_rows(src.crm_customers),
                        "full-scan")
    return wh.read_quarantine("crm_customers_all", "full-scan")


def _two_loads(spark, source_dir, table, first=FIRST_LOAD, second=SECOND_LOAD):
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    pipelines.load_dimensions(src, wh, first, tables=(table,), with_calendar=False)
    run = pipelines.load_dimensions(src, wh, second, tables=(table,), with_calendar=False)
    return wh.read_dim(table, run.run_id)


def run_scd2_merge_customer(spark, source_dir):
    return _two_loads(spark, source_dir, "dim_customer")


def run_scd2_rerun_account(spark, source_dir):
    return _two_loads(spark, source_dir, "dim_account")


def run_customer_history_replay(spark, source_dir):
    return customers.customer_history_replay(_sources(spark, source_dir).crm_customers)


def run_customer_history_as_of(spark, source_dir, as_of=QUARTER_END):
    """The replayed customer versions in force at the quarter end."""
    replayed = customers.customer_history_replay(_sources(spark, source_dir).crm_customers)
    return history.customer_history_as_of(replayed, as_of)


def run_scd2_integrity_check(spark, source_dir):
    replayed = customers.customer_history_replay(_sources(spark, source_dir).crm_customers)
    return history.scd2_integrity_check(replayed)


def run_customer_changes_between_loads(spark, source_dir):
    crm = _sources(spark, source_dir).crm_customers
    first = customers.dim_customer(crm, FIRST_LOAD)
    staged = customers.stage_dim_customer(crm, SECOND_LOAD)
    return history.customer_changes(first, staged)


def run_load_dimensions(spark, source_dir, load_date=FIRST_LOAD):
    src = _sources(spark, source_dir)
    run = pipelines.load_dimensions(src, _warehouse(spark), load_date)
    return pipelines.dimension_sizes(spark, run)


# --- facts and pipelines --------------------------------------------------------

def run_load_fact_payments(spark, source_dir, p_date=BUSINESS_DAY):
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    pipelines.load_fact_payments(src, wh, p_date)
    return pipelines.fact_rows_between(wh, "fact_payments", p_date, p_date,
                                       facts.FACT_PAYMENT_COLUMNS)


def run_load_fact_loans(spark, source_dir, p_date=BUSINESS_DAY):
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    pipelines.load_fact_loans(src, wh, p_date)
    return pipelines.fact_rows_between(wh, "fact_loans", p_date, p_date, facts.FACT_LOAN_COLUMNS)


def run_load_fact_account_balance(spark, source_dir, p_date=BUSINESS_DAY):
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    pipelines.load_fact_account_balance(src, wh, p_date)
    return pipelines.fact_rows_between(wh, "fact_account_balance", p_date, p_date,
                                       facts.FACT_BALANCE_COLUMNS)


def run_balance_snapshot_deduplicated(spark, source_dir, first_day=BALANCE_MONTH[0],
                                      last_day=BALANCE_MONTH[1]):
    """One balance row per account and open day of the month, for balance totals."""
    src = _sources(spark, source_dir)
    return facts.account_balance_snapshot(src.bank_accounts, src.account_types,
                                          first_day, last_day)


def run_daily_warehouse_run(spark, source_dir, business_date=BUSINESS_DAY):
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    run_id = pipelines.daily_warehouse_run(src, wh, business_date)
    return (wh.read_log().where(F.col("run_id") == run_id)
            .select("process_name", "status", "records_processed", "error_message", "details",
                    "execution_date", "run_id"))


def run_rerun_fact_payments_day(spark, source_dir, p_date=BUSINESS_DAY):
    """Load neighbouring days, then the day twice in replace mode; the day keeps one copy."""
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    d = as_date(p_date)
    for other in (d - dt.timedelta(days=1), d + dt.timedelta(days=1)):
        pipelines.load_fact_payments(src, wh, other)
    pipelines.load_fact_payments(src, wh, d, mode="replace")
    pipelines.load_fact_payments(src, wh, d, mode="replace")
    return pipelines.fact_rows_between(wh, "fact_payments", d, d, facts.FACT_PAYMENT_COLUMNS)


def run_backfill_fact_payments(spark, source_dir, first_day=PAYMENT_HISTORY[0],
                               last_day=PAYMENT_HISTORY[1]):
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    pipelines.backfill_fact_payments(src, wh, first_day, last_day)
    return pipelines.fact_rows_between(wh, "fact_payments", first_day, last_day,
                                       facts.FACT_PAYMENT_COLUMNS)


def run_backfill_account_balances(spark, source_dir, first_day=BALANCE_MONTH[0],
                                  last_day=BALANCE_MONTH[1]):
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    pipelines.backfill_account_balances(src, wh, first_day, last_day)
    return pipelines.fact_rows_between(wh, "fact_account_balance", first_day, last_day,
                                       facts.FACT_BALANCE_COLUMNS)


def run_resume_backfill_after_stop(spark, source_dir, first_day=PAYMENT_HISTORY[0],
                                   last_day=PAYMENT_HISTORY[1], stop_after_chunks: int = 3):
    """Stop a chunked backfill part way, start it again, and return the range."""
    src = _sources(spark, source_dir)
    wh = _warehouse(spark)
    try:
        pipelines.resumable_backfill_fact_payments(src, wh, first_day, last_day,
                                                   stop_after_chunks=stop_after_chunks)
    except pipelines.StopRequested:
        pass
    pipelines.resumable_backfill_fact_payments(src, wh, first_day, last_day)
    return pipelines.fact_rows_between(wh, "fact_payments", first_day, last_day,
                                       facts.FACT_PAYMENT_COLUMNS)


# --- streams --------------------------------------------------------------------

def _payment_stream(spark, source_dir) -> tuple[Sources, PaymentStream]:
    src = _sources(spark, source_dir)
    ensure_checkpoint_dir(spark)
    stream = PaymentStream(spark, new_work_dir(spark, "payment-stream"))
    stream.run(source_dir).awaitTermination()
    return src, stream


def run_stream_completed_payments(spark, source_dir):
    src, stream = _payment_stream(spark, source_dir)
    return stream.completed_payments(src.partner_banks)


def run_stream_daily_payment_totals(spark, source_dir):
    _, stream = _payment_stream(spark, source_dir)
    return stream.daily_totals()


def run_stream_customer_history(spark, source_dir):
    _sources(spark, source_dir)
    stream = CustomerHistoryStream(spark, new_work_dir(spark, "customer-stream"))
    stream.run(source_dir).awaitTermination()
    return stream.history()


# --- reports ----------------------------------------------------------------------

def run_daily_payment_totals(spark, source_dir):
    return payments.daily_payment_totals(_sources(spark, source_dir).payments)


def run_monthly_commission_by_branch(spark, source_dir):
    return payments.monthly_commission_by_branch(_sources(spark, source_dir).payments)


def run_payments_by_counterparty_country(spark, source_dir):
    src = _sources(spark, source_dir)
    return payments.payments_by_counterparty_country(src.payments, src.partner_banks,
                                                     src.reference_countries)


def run_customer_payment_summary(spark, source_dir):
    return payments.customer_payment_summary(_sources(spark, source_dir).payments)


def run_top_payers_by_volume(spark, source_dir):
    return payments.top_payers_by_volume(_sources(spark, source_dir).payments)


def run_approx_distinct_counterparties(spark, source_dir):
    return payments.approx_distinct_counterparties(_sources(spark, source_dir).payments)


def run_approx_payment_amount_quantiles(spark, source_dir):
    return payments.approx_payment_amount_quantiles(_sources(spark, source_dir).payments)


def run_approx_heavy_counterparties(spark, source_dir):
    return payments.approx_heavy_counterparties(_sources(spark, source_dir).payments)


def run_payment_latest_status(spark, source_dir):
    return payments.payment_latest_status(_sources(spark, source_dir).payments)


def run_duplicate_payment_rows(spark, source_dir):
    return payments.duplicate_payment_rows(_sources(spark, source_dir).payments)


def run_late_completed_payments(spark, source_dir):
    return payments.late_completed_payments(_sources(spark, source_dir).payments)


def run_payment_status_transitions(spark, source_dir):
    return payments.payment_status_transitions(_sources(spark, source_dir).payments)


def run_late_arrival_reload_days(spark, source_dir, cutoff=LATE_CUTOFF):
    return payments.late_arrival_reload_days(_sources(spark, source_dir).payments, cutoff)


def run_payment_fact_reconciliation(spark, source_dir):
    return payments.payment_fact_reconciliation(_sources(spark, source_dir).payments)


def run_branch_balance_summary(spark, source_dir, p_date=QUARTER_END):
    return portfolio.branch_balance_summary(_sources(spark, source_dir).bank_accounts, p_date)


def run_loan_portfolio_summary(spark, source_dir):
    src = _sources(spark, source_dir)
    return portfolio.loan_portfolio_summary(src.loans, src.bank_accounts)


def run_delinquent_loans(spark, source_dir, as_of=QUARTER_END):
    return portfolio.delinquent_loans(_sources(spark, source_dir).loans, as_of)


def run_customer_360(spark, source_dir, as_of=QUARTER_END):
    src = _sources(spark, source_dir)
    return portfolio.customer_360(src.crm_customers, src.bank_accounts, src.loans, src.deposits,
                                  src.payments, as_of)


def run_dormant_accounts(spark, source_dir):
    src = _sources(spark, source_dir)
    return portfolio.dormant_accounts(src.bank_accounts, src.account_types, src.payments)


def run_payments_with_customer_as_of(spark, source_dir):
    src = _sources(spark, source_dir)
    return history.payments_with_customer_as_of(src.payments, src.crm_customers)


def run_internal_transfer_flows(spark, source_dir):
    src = _sources(spark, source_dir)
    return networks.internal_transfer_flows(src.payments, src.bank_accounts)


def run_internal_transfer_components(spark, source_dir):
    src = _sources(spark, source_dir)
    return networks.internal_transfer_components(src.payments, src.bank_accounts)


def run_customer_household_components(spark, source_dir):
    src = _sources(spark, source_dir)
    return networks.customer_household_components(src.crm_customers, src.loans,
                                                  src.bank_accounts)


def run_loan_delinquency_model(spark, source_dir):
    src = _sources(spark, source_dir)
    features = models.loan_features(src.loans, src.bank_accounts, src.crm_customers,
                                    src.branches)
    return models.loan_delinquency_scores(features)


def run_payment_anomaly_scores(spark, source_dir):
    return models.payment_anomaly_scores(_sources(spark, source_dir).payments)


def run_customer_segments(spark, source_dir):
    src = _sources(spark, source_dir)
    return models.customer_segments(src.crm_customers, src.bank_accounts, src.payments)


def run_orphan_references(spark, source_dir):
    return quality.orphan_references(_sources(spark, source_dir))


def run_source_null_profile(spark, source_dir):
    return quality.source_null_profile(_sources(spark, source_dir))


def run_iban_validation(spark, source_dir):
    return quality.iban_validation(_sources(spark, source_dir).bank_accounts)


def run_customer_code_validation(spark, source_dir):
    return quality.customer_code_validation(_sources(spark, source_dir).crm_customers)


def run_shared_tax_id_customers(spark, source_dir):
    return quality.shared_tax_id_customers(_sources(spark, source_dir).crm_customers)



# --- investigations, past balances and exports ---------------------------------------

def run_trace_funds_from_account(spark, source_dir, suspect=SUSPECT_ACCOUNT, since=SUSPECT_SINCE):
    """Accounts that money from a suspect account could have reached since a day."""
    src = _sources(spark, source_dir)
    return tracing.trace_funds(tracing.transfer_days(src.payments, src.bank_accounts, since), suspect, since)


def run_month_end_balances(spark, source_dir, first_month=PAYMENT_HISTORY[0], last_month=PAYMENT_HISTORY[1]):
    src = _sources(spark, source_dir)
    return statements.month_end_balances(src.payments, src.bank_accounts, first_month, last_month)


def run_account_statements(spark, source_dir):
    src = _sources(spark, source_dir)
    return statements.account_statements(src.payments, src.bank_accounts)


def run_counterparty_directory(spark, source_dir):
    src = _sources(spark, source_dir)
    return counterparties.counterparty_directory(src.payments, src.partner_banks)


def run_split_payment_alerts(spark, source_dir, limit: int = 1000, days: int = 7):
    return counterparties.split_payment_alerts(_sources(spark, source_dir).payments, limit, days)


def run_connected_client_exposure(spark, source_dir):
    src = _sources(spark, source_dir)
    return networks.connected_client_exposure(src.crm_customers, src.loans, src.bank_accounts)


def run_masked_payments_export(spark, source_dir, key: str | None = None):
    """Write masked copies of payments, accounts and customers; returns the payments copy.

    The key comes from the caller or from the environment variable MASKING_KEY.  Without
    either, a new one is drawn and forgotten, so no later export has the same tokens.
    """
    src = _sources(spark, source_dir)
    copies = masking.masked_copies(src.payments, src.bank_accounts, src.crm_customers,
                                   key or os.environ.get("MASKING_KEY") or secrets.token_hex(32))
    folder = new_work_dir(spark, "masked-export")
    for name in ("payments", "accounts", "customers"):
        getattr(copies, name).write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/payments")


def run_fact_payments_with_dimensions(spark, source_dir, first_day=PAYMENT_HISTORY[0], last_day=PAYMENT_HISTORY[1]):
    """The payment fact of a range of days with the dimension versions valid on each payment's day."""
    src = _sources(spark, source_dir)
    return facts.fact_payments_with_dimensions(
        facts.fact_payments(src.payments, src.partner_banks, first_day, last_day), dimensions.dim_date(spark),
        customers.customer_history_replay(src.crm_customers), dimensions.stage_dim_account(src.bank_accounts, first_day),
        dimensions.stage_dim_bank(src.partner_banks, first_day), first_day, last_day)


def run_payer_inactivity_model(spark, source_dir, month=INACTIVITY_MONTH):
    """How likely each paying account makes no payment in the month that starts on a day."""
    src = _sources(spark, source_dir)
    return inactivity.inactivity_scores(src.payments, src.bank_accounts, src.crm_customers, month)
