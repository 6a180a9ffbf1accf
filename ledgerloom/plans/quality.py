"""Data-quality checks on the source tables: orphans, NULL profile, identifier checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.codes import (code_is_valid, code_kind, customer_code, iban_is_valid,
                                        iban_normalized)
from ledgerloom.sources.schemas import SOURCE_TABLES
from ledgerloom.sources.tables import Sources

# Foreign-key style links between source tables: (child table, column,
# parent table, parent key).
REFERENCE_LINKS = (
    ("loans", "account_id", "bank_accounts", "account_id"),
    ("deposits", "account_id", "bank_accounts", "account_id"),
    ("payments", "account_id", "bank_accounts", "account_id"),
    ("payments", "customer_id", "crm_customers", "customer_id"),
    ("bank_accounts", "customer_id", "crm_customers", "customer_id"),
    ("loans", "customer_id", "crm_customers", "customer_id"),
    ("payments", "counterparty_bank_id", "partner_banks", "bank_id"),
    ("bank_accounts", "branch_id", "branches", "branch_id"),
    ("payments", "branch_id", "branches", "branch_id"),
    ("bank_accounts", "currency_id", "reference_currencies", "currency_id"),
    ("bank_accounts", "account_type_id", "account_types", "account_type_id"),
    ("loans", "loan_officer_id", "employees", "employee_id"),
    ("crm_customers", "relationship_manager_id", "employees", "employee_id"),
    ("branches", "manager_id", "employees", "employee_id"),
    ("employees", "department_id", "bank_departments", "department_id"),
    ("crm_customers", "country_id", "reference_countries", "country_id"),
    ("partner_banks", "country_id", "reference_countries", "country_id"),
)


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows and distinct values of ``child.column`` that match no parent key.

    The child side is reduced to one row per value (with its row count)
    before the anti join, so a hot value costs one row in the shuffle.
    """
    values = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows")))
    keys = parent.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    missing = values.join(keys, values["_value"] == keys["_key"], "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_values"))


def orphan_references(sources: Sources) -> DataFrame:
    parts = [orphan_counts(sources.table(c), col, sources.table(p), key)
             .select(F.lit(f"{c}.{col}").alias("child"), "orphan_rows", "orphan_values")
             for c, col, p, key in REFERENCE_LINKS]
    return reduce(DataFrame.unionByName, parts)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and NULL count of every column, from one aggregation pass over the table."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}")
                   for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                      for i, c in enumerate(cols)])
    return (agg.select(F.col("_total").alias("total_rows"), F.explode(pairs).alias("_p"))
            .select(F.lit(table_name).alias("table_name"), F.col("_p.column_name"),
                    "total_rows", F.col("_p.null_rows")))


def source_null_profile(sources: Sources, tables=SOURCE_TABLES) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_profile(sources.table(t), t) for t in tables])


def iban_validation(bank_accounts: DataFrame) -> DataFrame:
    """Normalised IBAN of every account and whether it passes the ISO 13616 check."""
    normalized = iban_normalized("iban")
    return (bank_accounts.where(F.col("iban").isNotNull())
            .select("account_id", normalized.alias("iban_normalized"))
            .select("account_id", "iban_normalized",
                    iban_is_valid("iban_normalized").alias("is_valid")))


def customer_code_validation(crm_customers: DataFrame) -> DataFrame:
    """Kind (CNP, CUI, OTHER) and check-digit validity of each customer's code."""
    pairs = (crm_customers.where(F.col("cnp_cui").isNotNull())
             .select("customer_id", "cnp_cui").distinct())
    code = customer_code("cnp_cui")
    return pairs.select("customer_id", "cnp_cui", code_kind(code).alias("kind"),
                        code_is_valid(code).alias("is_valid"))


def shared_code_holders(crm_customers: DataFrame) -> DataFrame:
    """Distinct (code, customer) pairs: one row per customer holding a normalised code."""
    return (crm_customers.where(F.col("cnp_cui").isNotNull())
            .select(customer_code("cnp_cui").alias("code"), "customer_id").distinct())


def shared_tax_id_customers(crm_customers: DataFrame) -> DataFrame:
    """Codes held by two or more customer ids, with the ids in ascending order."""
    return (shared_code_holders(crm_customers)
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))
