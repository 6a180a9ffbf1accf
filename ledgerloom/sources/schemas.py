"""Declared schemas of the bank's source tables.

Sources are read with these schemas so that a scan never infers types and
every job sees the same column names and types: money is decimal(18,2),
timestamps are UTC instants, entity ids are bigint and code ids int.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"

_ADDRESS = ("country_id int, region string, city string, street string, street_nr string, "
            "building string, apt int, postal_code string, last_update timestamp")

SOURCE_SCHEMAS: dict[str, str] = {
    "crm_customers": (
        "customer_id bigint, first_name string, last_name string, cnp_cui string, "
        "customer_type string, risk_category string, kyc_date string, "
        "relationship_manager_id bigint, " + _ADDRESS),
    "employees": (
        "employee_id bigint, first_name string, last_name string, phone_number string, "
        "email string, department_id int, termination_date date, " + _ADDRESS),
    "branches": (
        "branch_id bigint, branch_name string, manager_id bigint, status string, " + _ADDRESS),
    "bank_departments": (
        "department_id int, department_name string, department_desc string, active string"),
    "reference_countries": "country_id int, country_name string, iso_code string",
    "reference_currencies": "currency_id int, currency_code string, currency_name string",
    "partner_banks": "bank_id bigint, bank_name string, swift_code string, country_id int",
    "account_types": "account_type_id int, type_category string, type_name string",
    "bank_accounts": (
        "account_id bigint, iban string, opening_date date, closing_date date, "
        "currency_id int, customer_id bigint, branch_id bigint, account_type_id int, "
        f"interest_type_id int, current_balance {MONEY}"),
    "loans": (
        "loan_id bigint, account_id bigint, customer_id bigint, loan_officer_id bigint, "
        f"next_payment_date date, loan_amount {MONEY}, principal_paid {MONEY}, "
        f"interest_paid {MONEY}, principal_past_due {MONEY}, interest_past_due {MONEY}"),
    "deposits": (
        f"deposit_id bigint, account_id bigint, deposit_amount {MONEY}, "
        f"interest_rate double, interest_accrued {MONEY}, maturity_date date"),
    "payments": (
        "payment_id bigint, transaction_date date, customer_id bigint, account_id bigint, "
        "branch_id bigint, channel_id int, payment_type_id int, counterparty_bank_id bigint, "
        "counterparty_name string, counterparty_account string, "
        f"amount {MONEY}, commission {MONEY}, status string, last_update timestamp"),
}

# Code tables that may be missing.
PAYMENT_CHANNELS = "channel_id int, channel_name string, channel_description string"
PAYMENT_TYPES = "payment_type_id int, type_name string, type_description string"
INTEREST_TYPES = "interest_id int, interest_code string, calculation_method string"

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


def source_schema(table: str) -> StructType:
    """The declared schema of one source table."""
    return StructType.fromDDL(SOURCE_SCHEMAS[table])
