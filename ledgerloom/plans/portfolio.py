"""Account and loan book reports: balances by branch, loan book, delinquency, 360 view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date
from ledgerloom.operators.relational import count_if, fits_broadcast
from ledgerloom.plans.facts import open_on
from ledgerloom.plans.payments import SUM_TYPE, completed_payments


def _zero() -> F.Column:
    return F.lit(0).cast("decimal(18,2)")


def branch_balance_summary(bank_accounts: DataFrame, p_date) -> DataFrame:
    """Open accounts, total balance and overdrawn accounts per branch and currency."""
    return (open_on(bank_accounts, p_date)
            .groupBy("branch_id", "currency_id")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("current_balance").cast(SUM_TYPE).alias("balance_sum"),
                 count_if(F.col("current_balance") < 0).alias("negative_accounts")))


def is_delinquent() -> F.Column:
    """Principal or interest is past due; NULL counts as 0."""
    return ((F.coalesce(F.col("principal_past_due"), _zero()) > 0)
            | (F.coalesce(F.col("interest_past_due"), _zero()) > 0))


def loan_portfolio_summary(loans: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Loans, amounts lent and past due, and delinquent loans per branch and currency."""
    acc = bank_accounts.select(F.col("account_id").alias("_acc"), "branch_id", "currency_id")
    book = loans.join(acc, loans["account_id"] == acc["_acc"], "inner")
    return (book.groupBy("branch_id", "currency_id")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum("loan_amount").cast(SUM_TYPE).alias("loan_amount_sum"),
                 F.sum("principal_past_due").cast(SUM_TYPE).alias("principal_past_due_sum"),
                 F.sum("interest_past_due").cast(SUM_TYPE).alias("interest_past_due_sum"),
                 count_if(is_delinquent()).alias("delinquent_loans")))


def delinquent_loans(loans: DataFrame, as_of) -> DataFrame:
    """Loans with amounts past due, the total due and days until the next payment."""
    total = (F.coalesce(F.col("principal_past_due"), _zero())
             + F.coalesce(F.col("interest_past_due"), _zero()))
    return (loans.where(total > 0)
            .select("loan_id", "account_id", "customer_id",
                    total.cast("decimal(18,2)").alias("past_due_total"), "next_payment_date",
                    F.datediff("next_payment_date", F.lit(as_date(as_of))).cast("int")
                    .alias("days_until_next")))


def customer_360(crm_customers: DataFrame, bank_accounts: DataFrame, loans: DataFrame,
                 deposits: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """One row per customer: accounts, open balance, loans, deposits, completed payments.

    Every side is aggregated to one row per customer before the joins, so a
    customer with many accounts or payments costs one row in each join.
    """
    d = F.lit(as_date(as_of))
    is_open = (F.col("opening_date") <= d) & (F.col("closing_date").isNull()
                                               | (F.col("closing_date") >= d))
    people = crm_customers.select("customer_id").distinct()
    accounts = (bank_accounts.groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("accounts"),
                     count_if(is_open).alias("open_accounts"),
                     F.sum(F.when(is_open, F.col("current_balance"))).alias("_open_balance")))
    loan_counts = loans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("loans"))
    owners = bank_accounts.select(F.col("account_id").alias("_acc"),
                                  F.col("customer_id").alias("_owner"))
    per_account = deposits.groupBy("account_id").agg(F.count(F.lit(1)).alias("_deps"))
    deposit_counts = (per_account.join(owners, per_account["account_id"] == owners["_acc"],
                                       "inner")
                      .groupBy(F.col("_owner").alias("customer_id"))
                      .agg(F.sum("_deps").alias("deposits")))
    paid = (completed_payments(payments).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("completed_payments")))
    out = (people.join(accounts, "customer_id", "left")
           .join(loan_counts, "customer_id", "left")
           .join(deposit_counts, "customer_id", "left")
           .join(paid, "customer_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "customer_id",
        F.coalesce("accounts", zero).alias("accounts"),
        F.coalesce("open_accounts", zero).alias("open_accounts"),
        F.coalesce(F.col("_open_balance"), _zero()).cast(SUM_TYPE).alias("open_balance"),
        F.coalesce("loans", zero).alias("loans"),
        F.coalesce(F.col("deposits").cast("bigint"), zero).alias("deposits"),
        F.coalesce("completed_payments", zero).alias("completed_payments"))


def dormant_accounts(bank_accounts: DataFrame, account_types: DataFrame, payments: DataFrame,
                     quarter_start="2025-01-01", quarter_end="2025-03-31") -> DataFrame:
    """Open current and card accounts with no completed payment in the quarter."""
    lo, hi = F.lit(as_date(quarter_start)), F.lit(as_date(quarter_end))
    kinds = (account_types.where(F.col("type_category").isin("CURRENT", "CARD"))
             .select(F.col("account_type_id").alias("_type")).distinct())
    kinds = F.broadcast(kinds) if fits_broadcast(kinds) else kinds
    candidates = (open_on(bank_accounts, as_date(quarter_end))
                  .join(kinds, F.col("account_type_id") == kinds["_type"], "left_semi")
                  .select("account_id", "customer_id"))
    activity = (completed_payments(payments).groupBy(F.col("account_id").alias("_acc"))
                .agg(F.max("transaction_date").alias("last_payment_date"),
                     F.max(F.col("transaction_date").between(lo, hi)).alias("_active")))
    joined = candidates.join(activity, candidates["account_id"] == activity["_acc"], "left")
    return (joined.where(~F.coalesce(F.col("_active"), F.lit(False)))
            .select("account_id", "customer_id", "last_payment_date"))
