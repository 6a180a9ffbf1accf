"""Networks in the bank's data: internal transfer flows and linked customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import squeeze_upper
from ledgerloom.operators.graph import connected_components
from ledgerloom.plans.payments import SUM_TYPE, completed_payments
from ledgerloom.plans.quality import shared_code_holders


def internal_transfers(payments: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Completed payments matched to the bank's own accounts by counterparty IBAN.

    A payment matches every account whose IBAN, without white space and
    upper-cased, equals its counterparty account written the same way.
    """
    paid = (completed_payments(payments)
            .select("payment_id", "account_id", "branch_id", "transaction_date", "amount",
                    squeeze_upper("counterparty_account").alias("_iban"))
            .where(F.col("_iban").isNotNull()))
    targets = (bank_accounts.select(F.col("account_id").alias("to_account_id"),
                                    F.col("branch_id").alias("to_branch_id"),
                                    squeeze_upper("iban").alias("_iban"))
               .where(F.col("_iban").isNotNull()))
    return paid.join(targets, "_iban", "inner").drop("_iban")


def internal_transfer_flows(payments: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Count and value of internal transfers per (payer branch, target branch)."""
    return (internal_transfers(payments, bank_accounts)
            .groupBy(F.col("branch_id").alias("from_branch_id"), "to_branch_id")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum("amount").cast(SUM_TYPE).alias("amount_sum")))


def internal_transfer_components(payments: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Accounts grouped into networks connected by internal transfers."""
    edges = (internal_transfers(payments, bank_accounts)
             .select(F.col("account_id").alias("src"), F.col("to_account_id").alias("dst")))
    return connected_components(edges).select(
        F.col("node").alias("account_id"), F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint").alias("component_size"))


def customer_household_components(crm_customers: DataFrame, loans: DataFrame,
                                  bank_accounts: DataFrame) -> DataFrame:
    """Customers linked by a shared personal/company code or by co-borrowed loans.

    Customers sharing a code are linked to the smallest id holding it (a
    star, same connectivity as all pairs); a loan links its customer to the
    owner of the account it names when they differ.  Only groups of two or
    more customers are returned.
    """
    holders = shared_code_holders(crm_customers)
    first_holder = holders.groupBy("code").agg(F.min("customer_id").alias("_first"))
    by_code = (holders.join(first_holder, "code")
               .select(F.col("customer_id").alias("src"), F.col("_first").alias("dst")))
    owners = bank_accounts.select(F.col("account_id").alias("_acc"),
                                  F.col("customer_id").alias("_owner"))
    co_borrowed = (loans.join(owners, loans["account_id"] == owners["_acc"], "inner")
                   .where(F.col("customer_id").isNotNull() & F.col("_owner").isNotNull()
                          & (F.col("customer_id") != F.col("_owner")))
                   .select(F.col("customer_id").alias("src"), F.col("_owner").alias("dst")))
    components = connected_components(by_code.unionByName(co_borrowed))
    return (components.where(F.col("component_size") >= 2)
            .select(F.col("node").alias("customer_id"), F.col("component").alias("component_id"),
                    F.col("component_size").cast("bigint").alias("component_size")))


def connected_client_exposure(crm_customers: DataFrame, loans: DataFrame,
                              bank_accounts: DataFrame) -> DataFrame:
    """Loan exposure of each group of connected customers, per currency of the loans' accounts.

    A customer without connections is a group of its own; loans without a customer form a
    group with a NULL id and no customers.  ``exposure_share`` is the group's part of all
    loans in the currency.
    """
    groups = (customer_household_components(crm_customers, loans, bank_accounts)
              .select("customer_id", "component_id", "component_size"))
    amount = lambda column: F.coalesce(F.col(column), F.lit(0))
    alone = F.when(F.col("customer_id").isNull(), 0).otherwise(1)
    exposure = (loans.join(groups, "customer_id", "left")
                .join(bank_accounts.select("account_id", "currency_id"), "account_id", "left")
                .groupBy(F.coalesce("component_id", "customer_id").alias("group_id"), "currency_id")
                .agg(F.max(F.coalesce("component_size", alone)).cast("bigint").alias("customers"),
                     F.count(F.lit(1)).alias("loans"),
                     F.sum(amount("loan_amount") - amount("principal_paid")).cast(SUM_TYPE).alias("exposure"),
                     F.sum(amount("principal_past_due") + amount("interest_past_due")).cast(SUM_TYPE).alias("past_due")))
    book = exposure.groupBy(F.col("currency_id").alias("_currency")).agg(F.sum("exposure").alias("_book"))
    share = F.when(F.col("_book") != 0, F.col("exposure").cast("double") / F.col("_book").cast("double"))
    return (exposure.join(book, F.col("currency_id").eqNullSafe(F.col("_currency")))
            .select(*exposure.columns, share.alias("exposure_share")))
