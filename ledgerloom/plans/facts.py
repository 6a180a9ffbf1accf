"""Daily facts: payments, loan snapshot and account balance snapshot.

Every builder takes source frames and a business date and returns the rows
one load of that date writes.  Date filters apply to the raw date columns so
Catalyst pushes them into the Parquet scan; only code tables (banks,
account types) are broadcast, and only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date, date_key
from ledgerloom.operators.relational import fits_broadcast, lookup_join
from ledgerloom.operators.scd2 import VALID_FROM, VALID_UNTIL
from ledgerloom.operators.validity import join_valid_versions

COMPLETED = "COMPLETED"

FACT_PAYMENT_COLUMNS = ("payment_id", "date_id", "customer_id", "account_id", "branch_id",
                        "channel_id", "country_id", "pmnt_type_id", "counterprty_bnk_id",
                        "counterprty_name", "counterprty_accnt", "amount", "commission")
FACT_LOAN_COLUMNS = ("date_id", "initial_date_id", "next_payment_date_id", "loan_officer_id",
                     "account_id", "branch_id", "currency_id", "customer_id", "interest_id",
                     "initial_loan_amount", "principal_paid", "interest_paid",
                     "principal_past_due", "interest_past_due")
FACT_BALANCE_COLUMNS = ("date_id", "account_id", "currency_id", "customer_id", "branch_id",
                        "current_balance", "interest_accrued", "status")

# Declared so that a table without rows can be read back.
FACT_SCHEMAS = {
    "fact_payments": (
        "payment_id bigint, customer_id bigint, account_id bigint, branch_id bigint, channel_id int, "
        "country_id int, pmnt_type_id int, counterprty_bnk_id bigint, counterprty_name string, "
        "counterprty_accnt string, amount decimal(18,2), commission decimal(18,2), date_id int"),
    "fact_loans": (
        "initial_date_id int, next_payment_date_id int, loan_officer_id bigint, account_id bigint, "
        "branch_id bigint, currency_id int, customer_id bigint, interest_id int, "
        "initial_loan_amount decimal(18,2), principal_paid decimal(18,2), interest_paid decimal(18,2), "
        "principal_past_due decimal(18,2), interest_past_due decimal(18,2), date_id int"),
    "fact_account_balance": (
        "account_id bigint, currency_id int, customer_id bigint, branch_id bigint, "
        "current_balance decimal(18,2), interest_accrued decimal(18,2), status string, date_id int"),
}


def completed_on(payments: DataFrame, first_day, last_day=None) -> DataFrame:
    """Rows stored with status exactly ``COMPLETED`` and a transaction date in range."""
    first = as_date(first_day)
    last = as_date(last_day) if last_day is not None else first
    day = F.col("transaction_date")
    in_range = (day == F.lit(first)) if first == last else day.between(F.lit(first), F.lit(last))
    return payments.where(in_range & (F.col("status") == COMPLETED))


def with_bank_country(payments: DataFrame, partner_banks: DataFrame) -> DataFrame:
    """Add the counterparty bank's ``country_id`` (NULL for unknown or NULL banks)."""
    banks = partner_banks.select(F.col("bank_id").alias("_bank_id"),
                                 F.col("country_id").alias("_bank_country_id"))
    return lookup_join(payments, banks, payments["counterparty_bank_id"] == banks["_bank_id"],
                       "left")


def fact_payments(payments: DataFrame, partner_banks: DataFrame, first_day,
                  last_day=None) -> DataFrame:
    """Completed payments of one day (or a range of days) in fact layout."""
    rows = with_bank_country(completed_on(payments, first_day, last_day), partner_banks)
    return rows.select(
        "payment_id",
        date_key("transaction_date").alias("date_id"),
        "customer_id", "account_id", "branch_id", "channel_id",
        F.col("_bank_country_id").alias("country_id"),
        F.col("payment_type_id").alias("pmnt_type_id"),
        F.col("counterparty_bank_id").alias("counterprty_bnk_id"),
        F.col("counterparty_name").alias("counterprty_name"),
        F.col("counterparty_account").alias("counterprty_accnt"),
        "amount", "commission")


def fact_loans(loans: DataFrame, bank_accounts: DataFrame, p_date) -> DataFrame:
    """Today's state of every loan that has an account, stamped with ``p_date``.

    No date filter applies: closed accounts and accounts opened later are kept.
    Both sides are entity-sized, so this is a shuffle join on ``account_id``.
    """
    acc = bank_accounts.select(F.col("account_id").alias("_acc_id"), "opening_date",
                               F.col("branch_id").alias("_branch_id"),
                               F.col("currency_id").alias("_currency_id"),
                               F.col("interest_type_id").alias("_interest_type_id"))
    joined = loans.join(acc, loans["account_id"] == acc["_acc_id"], "inner")
    return joined.select(
        F.lit(date_key_literal(p_date)).alias("date_id"),
        date_key("opening_date").alias("initial_date_id"),
        date_key("next_payment_date").alias("next_payment_date_id"),
        "loan_officer_id", "account_id",
        F.col("_branch_id").alias("branch_id"),
        F.col("_currency_id").alias("currency_id"),
        "customer_id",
        F.col("_interest_type_id").alias("interest_id"),
        F.col("loan_amount").alias("initial_loan_amount"),
        "principal_paid", "interest_paid", "principal_past_due", "interest_past_due")


def date_key_literal(p_date) -> int:
    d = as_date(p_date)
    return d.year * 10000 + d.month * 100 + d.day


def open_on(df: DataFrame, p_date, start_col: str = "opening_date",
            end_col: str = "closing_date") -> DataFrame:
    """Rows open on ``p_date``: started on or before it, not ended before it."""
    d = F.lit(as_date(p_date))
    return df.where((F.col(start_col) <= d) & (F.col(end_col).isNull() | (F.col(end_col) >= d)))


def _type_flags(account_types: DataFrame) -> tuple[DataFrame, dict]:
    """Per type id: whether it earns interest (DEPOSIT or LOAN) and whether it is a loan.

    Also returns the facts that decide ``NOT IN`` over the loan type ids under
    SQL NULL logic: whether that list is empty and whether it holds a NULL.
    The list is a code table, so the one-row summary is collected.
    """
    cat = F.col("type_category")
    flags = (account_types.groupBy(F.col("account_type_id").alias("_type_id"))
             .agg(F.max(cat.isin("DEPOSIT", "LOAN")).alias("_interest_type"),
                  F.max(cat == "LOAN").alias("_loan_type")))
    summary = account_types.agg(
        F.count(F.when(cat == "LOAN", F.lit(1))).alias("loan_types"),
        F.count(F.when((cat == "LOAN") & F.col("account_type_id").isNull(), F.lit(1)))
        .alias("null_loan_types")).first()
    return flags, {"empty": summary["loan_types"] == 0,
                   "has_null": summary["null_loan_types"] > 0}


def _not_in_loan_types(type_id: Column, is_loan: Column, facts: dict) -> Column:
    """``type_id NOT IN (loan type ids)`` with SQL three-valued logic."""
    if facts["empty"]:
        return F.lit(True)
    unknown = F.lit(None).cast("boolean")
    if facts["has_null"]:
        return F.when(is_loan, F.lit(False)).otherwise(unknown)
    return (F.when(type_id.isNull(), unknown)
            .when(is_loan, F.lit(False)).otherwise(F.lit(True)))


def fact_account_balance(bank_accounts: DataFrame, loans: DataFrame, deposits: DataFrame,
                         account_types: DataFrame, first_day, last_day=None) -> DataFrame:
    """Balance, accrued interest and status of every account open on each day.

    Each account is left-joined to its loans and then its deposits, so m loans
    and n deposits give max(m,1) * max(n,1) rows, each carrying the account's
    full balance; do not sum balances over this fact without deduplicating.
    For a range of days the joined rows are expanded last to the days their
    account is open (bounded by the range), so one job builds the whole range.
    """
    flags, facts = _type_flags(account_types)
    accounts = _open_accounts(bank_accounts, first_day, last_day)
    loan_side = loans.select(F.col("account_id").alias("_loan_acc"), "interest_past_due")
    dep_side = deposits.select(F.col("account_id").alias("_dep_acc"),
                               F.col("interest_accrued").alias("_dep_interest"))
    flags_side = F.broadcast(flags) if fits_broadcast(flags) else flags
    rows = _per_day(accounts
                    .join(loan_side, accounts["account_id"] == loan_side["_loan_acc"], "left")
                    .join(dep_side, accounts["account_id"] == dep_side["_dep_acc"], "left")
                    .join(flags_side, accounts["account_type_id"] == flags_side["_type_id"], "left"))
    earns = F.coalesce(F.col("_interest_type"), F.lit(False))
    interest = F.when(earns, F.coalesce(F.col("_dep_interest"), F.col("interest_past_due"),
                                        F.lit(0).cast("decimal(18,2)"))
                      ).otherwise(F.lit(0).cast("decimal(18,2)"))
    return rows.select(
        date_key("_day").alias("date_id"),
        "account_id", "currency_id", "customer_id", "branch_id", "current_balance",
        interest.cast("decimal(18,2)").alias("interest_accrued"),
        _balance_status(facts).alias("status"))


def account_balance_snapshot(bank_accounts: DataFrame, account_types: DataFrame,
                             first_day, last_day=None) -> DataFrame:
    """One row per account and day open: the balance fact without its duplicates.

    The balance fact repeats an account once per loan and deposit pairing;
    all those rows share the account's balance and status and differ only in
    interest.  This snapshot is what balance totals should be summed over.
    It skips the loan and deposit joins altogether instead of deduplicating
    the fact; repeated account rows are collapsed on the accounts table,
    before the expansion to days, so the only shuffles are over accounts and
    the small account-type lookup.
    """
    flags, facts = _type_flags(account_types)
    accounts = _open_accounts(bank_accounts, first_day, last_day, distinct=True)
    flags_side = F.broadcast(flags) if fits_broadcast(flags) else flags
    rows = _per_day(accounts.join(
        flags_side, accounts["account_type_id"] == flags_side["_type_id"], "left"))
    return rows.select(
        date_key("_day").alias("date_id"),
        "account_id", "currency_id", "customer_id", "branch_id", "current_balance",
        _balance_status(facts).alias("status"))


def days_with_open_accounts(bank_accounts: DataFrame, first_day, last_day=None) -> DataFrame:
    """``date_id`` of every day of the range on which an account is open."""
    rows = _per_day(_open_accounts(bank_accounts, first_day, last_day).select("_from", "_until").distinct())
    return rows.select(date_key("_day").alias("date_id")).distinct()


def _open_accounts(bank_accounts: DataFrame, first_day, last_day=None,
                   distinct: bool = False) -> DataFrame:
    """Accounts open within the range, with the first and last such day.

    An account that closes before it opens is never open.  With ``distinct``
    repeated account rows are collapsed.
    """
    accounts = bank_accounts.select("account_id", "currency_id", "customer_id", "branch_id",
                                    "current_balance", "account_type_id", "opening_date",
                                    "closing_date")
    if distinct:
        accounts = accounts.distinct()
    first = F.lit(as_date(first_day))
    last = F.lit(as_date(last_day)) if last_day is not None else first
    return (accounts.where(F.col("opening_date").isNotNull())
            .withColumn("_from", F.greatest(F.col("opening_date"), first))
            .withColumn("_until", F.least(F.coalesce(F.col("closing_date"), last), last))
            .where(F.col("_from") <= F.col("_until")))


def _per_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_day", F.explode(F.sequence("_from", "_until")))


def _balance_status(facts) -> F.Column:
    """CLOSED, OVERDRAWN (negative balance outside loan types) or ACTIVE."""
    not_loan = _not_in_loan_types(F.col("account_type_id"),
                                  F.coalesce(F.col("_loan_type"), F.lit(False)), facts)
    return (F.when(F.col("closing_date").isNotNull(), F.lit("CLOSED"))
            .when((F.col("current_balance") < 0) & not_loan, F.lit("OVERDRAWN"))
            .otherwise(F.lit("ACTIVE")))


def fact_payments_with_dimensions(payment_facts: DataFrame, calendar: DataFrame, customer_history: DataFrame,
                                  accounts: DataFrame, banks: DataFrame, first_day, last_day) -> DataFrame:
    """The payment fact with the calendar day and the customer, account and bank versions valid on it.

    A fact without a valid version keeps NULLs there; several customer versions valid on
    one day give a row each.
    """
    rows = payment_facts.join(calendar.select("date_id", "date", "year", "monnr", "quartertxt", "iseom"), "date_id", "left")
    for versions, fact_key, key, columns in (
            (customer_history, "customer_id", "customer_id", ("customer_type_id", "risk_category_id", "nationality_id")),
            (accounts, "account_id", "account_id", ("account_iban", "currency_id")),
            (banks, "counterprty_bnk_id", "bank_id", ("bank_name", "swift_code"))):
        rows = join_valid_versions(rows, versions.select(key, *columns, VALID_FROM, VALID_UNTIL), fact_key, key,
                                   "date", first_day, last_day)
    return rows.select(*FACT_PAYMENT_COLUMNS, *(c for c in rows.columns if c not in (*FACT_PAYMENT_COLUMNS, "date")))
