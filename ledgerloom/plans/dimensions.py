"""The calendar and the history dimensions of the warehouse.

Each dimension is a :class:`DimensionSpec`: a staging function from the
source tables to the rows a load at date D stages (already stamped with
``valid_from``/``valid_until``), its business key and its tracked columns.
One generic merge (:func:`ledgerloom.operators.scd2.scd2_merge`) turns staged
rows into history for all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date, date_key, is_month_end, padded_name
from ledgerloom.functions.text import decode, title_case
from ledgerloom.operators import scd2
from ledgerloom.plans import customers
from ledgerloom.sources.schemas import INTEREST_TYPES, PAYMENT_CHANNELS, PAYMENT_TYPES
from ledgerloom.sources.tables import Sources

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"

# Customer type code -> description on the type dimension (exact codes).
CUSTOMER_TYPE_DESCRIPTIONS = {
    "INDIVIDUAL": "Individual customer",
    "SME": "Small and medium enterprise",
    "CORPORATE": "Large corporate entity",
}
CUSTOMER_TYPE_DEFAULT = "Other customer type"
# Risk category code -> description on the risk dimension (exact codes).
RISK_CATEGORY_DESCRIPTIONS = {
    "LOW": "Low credit risk",
    "MEDIUM": "Medium credit risk",
    "HIGH": "High credit risk",
    "VERYHIGH": "Very high credit risk",
}
RISK_CATEGORY_DEFAULT = "Undefined risk"

# Owner tags of the stacked address dimension.
ADDRESS_TAGS = {"customer": "CUST", "branch": "BRANCH", "employee": "EMP"}
ADDRESS_COLUMNS = ("country_id", "region", "city", "street", "street_nr", "apt")


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``date``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("date"))


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with keys and names."""
    days = date_spine(spark, start, end)
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("monnr"),
        F.date_format(d, "MMM").alias("monnmshort"),
        padded_name(d, "MMMM").alias("monnmlng"),
        F.dayofweek(d).alias("dayofwknr"),
        F.date_format(d, "EEE").alias("dayofwkshrt"),
        padded_name(d, "EEEE").alias("dayofwklng"),
        F.quarter(d).alias("quarternr"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quartertxt"),
        is_month_end(d).alias("iseom"),
    )


def stage_dim_address(customer_source: DataFrame, branches: DataFrame, employees: DataFrame,
                      load_date) -> DataFrame:
    """Customer, branch and employee addresses stacked and tagged by owner type."""
    def tagged(df: DataFrame, id_col: str, tag: str) -> DataFrame:
        return df.select(F.col(id_col).alias("source_id"), F.lit(tag).alias("source_type"),
                         "country_id", "region", "city", "street", "street_nr",
                         F.coalesce(F.col("apt"), F.lit(0)).alias("apt"))
    stacked = (tagged(customer_source, "customer_id", ADDRESS_TAGS["customer"])
               .unionByName(tagged(branches, "branch_id", ADDRESS_TAGS["branch"]))
               .unionByName(tagged(employees, "employee_id", ADDRESS_TAGS["employee"])))
    return scd2.stage(stacked, load_date)


def _owner_address_id(owners: DataFrame, owner_key: str, addresses: DataFrame, tag: str,
                      what: str) -> DataFrame:
    """Attach the id of the owner's address row; more than one match fails the job."""
    matches = (addresses.where(F.col("source_type") == tag)
               .groupBy("source_id").agg(F.count(F.lit(1)).alias("_matches")))
    joined = owners.join(matches, owners[owner_key] == matches["source_id"], "left")
    address_id = (F.when(F.col("_matches") > 1,
                         F.raise_error(F.concat(F.lit(f"more than one address row for {what} "),
                                                F.col(owner_key).cast("string"))))
                  .otherwise(F.col("source_id")).cast("bigint"))
    return joined.withColumn("_address_id", address_id).drop("source_id", "_matches")


def stage_dim_employees(employees: DataFrame, addresses: DataFrame, load_date) -> DataFrame:
    with_addr = _owner_address_id(employees, "employee_id", addresses,
                                  ADDRESS_TAGS["employee"], "employee")
    rows = with_addr.select(
        "employee_id",
        F.col("first_name").alias("employee_name"),
        F.col("last_name").alias("employee_surname"),
        F.col("phone_number").alias("employee_phone"),
        F.col("email").alias("employee_email"),
        F.col("department_id").alias("employee_dep_id"),
        F.col("_address_id").alias("employee_address_id"),
        "termination_date")
    staged = scd2.stage(rows, load_date, scd2.valid_until_from_date("termination_date"))
    return staged.drop("termination_date")


def stage_dim_branch(branches: DataFrame, addresses: DataFrame, load_date) -> DataFrame:
    with_addr = _owner_address_id(branches, "branch_id", addresses,
                                  ADDRESS_TAGS["branch"], "branch")
    rows = with_addr.select("branch_id", "branch_name",
                            F.col("_address_id").alias("address_id"), "manager_id", "status")
    staged = scd2.stage(rows, load_date,
                        scd2.valid_until_from_flag(F.col("status") == "INACTIVE", load_date))
    return staged.drop("status")


def _numbered_codes(customer_source: DataFrame, code_col: str, id_col: str, name_col: str,
                    desc_col: str, descriptions: dict, default: str, load_date,
                    fixed_ids: dict | None = None) -> DataFrame:
    """Distinct codes numbered from 1 in binary order (NULL last), title-cased, decoded.

    The numbering window runs over the distinct codes only, a code list of a
    handful of rows, so its single partition is harmless.  With ``fixed_ids``
    the codes take the ids the customer rows use instead (unknown codes share
    id 0, kept once under the default description), so the two agree.
    """
    codes = customer_source.select(F.col(code_col).alias("_code")).distinct()
    if fixed_ids is not None:
        known = codes.where(F.col("_code").isin(*fixed_ids)).select(
            decode("_code", fixed_ids, 0).cast("int").alias(id_col),
            title_case("_code").alias(name_col),
            decode("_code", descriptions, default).alias(desc_col))
        other = (codes.where(~F.col("_code").isin(*fixed_ids) | F.col("_code").isNull())
                 .select(F.lit(0).alias(id_col), F.lit("Other").alias(name_col),
                         F.lit(default).alias(desc_col)).distinct())
        return scd2.stage(known.unionByName(other), load_date)
    numbered = codes.select(
        F.row_number().over(Window.orderBy(F.col("_code").asc_nulls_last()))
        .cast("int").alias(id_col),
        title_case("_code").alias(name_col),
        decode("_code", descriptions, default).alias(desc_col))
    return scd2.stage(numbered, load_date)


def stage_dim_customer_type(customer_source: DataFrame, load_date,
                            consistent_ids: bool = False) -> DataFrame:
    return _numbered_codes(customer_source, "customer_type", "customer_type_id",
                           "customer_type_name", "customer_type_description",
                           CUSTOMER_TYPE_DESCRIPTIONS, CUSTOMER_TYPE_DEFAULT, load_date,
                           customers.CUSTOMER_TYPE_IDS if consistent_ids else None)


def stage_dim_risk_category(customer_source: DataFrame, load_date,
                            consistent_ids: bool = False) -> DataFrame:
    return _numbered_codes(customer_source, "risk_category", "risk_category_id",
                           "risk_category_name", "risk_category_description",
                           RISK_CATEGORY_DESCRIPTIONS, RISK_CATEGORY_DEFAULT, load_date,
                           customers.RISK_CATEGORY_IDS if consistent_ids else None)


def stage_dim_country(reference_countries: DataFrame, load_date) -> DataFrame:
    return scd2.stage(reference_countries.select("country_id", "country_name"), load_date)


def stage_dim_bank(partner_banks: DataFrame, load_date) -> DataFrame:
    return scd2.stage(partner_banks.select("bank_id", "bank_name", "swift_code", "country_id"),
                      load_date)


def stage_dim_departments(bank_departments: DataFrame, load_date) -> DataFrame:
    rows = bank_departments.select(F.col("department_id").alias("dep_id"),
                                   F.col("department_name").alias("dep_name"),
                                   F.col("department_desc").alias("dep_desc"), "active")
    staged = scd2.stage(rows, load_date,
                        scd2.valid_until_from_flag(F.col("active") == "N", load_date))
    return staged.drop("active")


def stage_dim_currency(reference_currencies: DataFrame, load_date) -> DataFrame:
    return scd2.stage(reference_currencies.select("currency_id", "currency_code",
                                                  "currency_name"), load_date)


def stage_dim_account(bank_accounts: DataFrame, load_date) -> DataFrame:
    rows = bank_accounts.select("account_id", F.col("iban").alias("account_iban"),
                                "opening_date", "closing_date", "currency_id")
    return scd2.stage(rows, load_date, scd2.valid_until_from_date("closing_date"))


def _with_unlisted(listed: DataFrame, used: DataFrame, id_col: str, **generic: Column) -> DataFrame:
    """The code table's rows, and one with generic values for each id in use that it lacks."""
    key = listed.columns[0]
    ids = used.select(F.col(id_col).cast("int").alias(key)).where(F.col(key).isNotNull()).distinct()
    missing = ids.join(listed, key, "left_anti").select(
        key, *(generic.get(c, F.lit(None)).cast(listed.schema[c].dataType).alias(c) for c in listed.columns[1:]))
    return listed.unionByName(missing)


def stage_dim_pmnt_channel(channels: DataFrame, payments: DataFrame, load_date) -> DataFrame:
    """Payment channels of the code table and of the payments."""
    return scd2.stage(_with_unlisted(
        channels, payments, "channel_id",
        channel_name=F.concat(F.lit("Channel "), F.col("channel_id").cast("string"))), load_date)


def stage_dim_pmnt_type(types: DataFrame, payments: DataFrame, load_date) -> DataFrame:
    """Payment types of the code table and of the payments."""
    listed = types.toDF("pmnt_type_id", "pmnt_type_name", "pmnt_type_description")
    return scd2.stage(_with_unlisted(
        listed, payments, "payment_type_id",
        pmnt_type_name=F.concat(F.lit("Payment type "), F.col("pmnt_type_id").cast("string"))), load_date)


def stage_dim_interest_type(types: DataFrame, bank_accounts: DataFrame, load_date) -> DataFrame:
    """Interest types of the code table and of the accounts; the percent stays NULL."""
    listed = types.select(F.col("interest_id").alias("intrst_type_id"), F.col("interest_code").alias("intrst_type_code"),
                          F.lit(None).cast("decimal(9,4)").alias("intrst_percent"),
                          F.col("calculation_method").alias("intrst_period"))
    return scd2.stage(_with_unlisted(
        listed, bank_accounts, "interest_type_id",
        intrst_type_code=F.concat(F.lit("IT"), F.col("intrst_type_id").cast("string"))), load_date)


@dataclass(frozen=True)
class LoadInputs:
    """Inputs of one dimension load: the sources and the as-of customer images."""
    sources: Sources
    load_date: object
    customer_source: DataFrame      # every as-of-D image (address staging keeps bad ones)
    addresses: DataFrame            # staged address rows (employees and branches look up)
    consistent_code_ids: bool = False


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    stage: Callable[[LoadInputs], DataFrame]


def load_inputs(sources: Sources, load_date, consistent_code_ids: bool = False) -> LoadInputs:
    customer_source = customers.customer_source_as_of(sources.crm_customers, load_date)
    addresses = stage_dim_address(customer_source, sources.branches, sources.employees,
                                  load_date)
    return LoadInputs(sources, load_date, customer_source, addresses, consistent_code_ids)


def _good_customers(i: LoadInputs) -> DataFrame:
    return customers.without_quarantined(i.customer_source)


DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec("dim_address", ("source_id", "source_type"), ADDRESS_COLUMNS,
                  lambda i: i.addresses),
    DimensionSpec("dim_country", ("country_id",), ("country_name",),
                  lambda i: stage_dim_country(i.sources.reference_countries, i.load_date)),
    DimensionSpec("dim_customer_type", ("customer_type_id",),
                  ("customer_type_name", "customer_type_description"),
                  lambda i: stage_dim_customer_type(_good_customers(i), i.load_date,
                                                    i.consistent_code_ids)),
    DimensionSpec("dim_risk_category", ("risk_category_id",),
                  ("risk_category_name", "risk_category_description"),
                  lambda i: stage_dim_risk_category(_good_customers(i), i.load_date,
                                                    i.consistent_code_ids)),
    DimensionSpec("dim_employees", ("employee_id",),
                  ("employee_name", "employee_surname", "employee_phone", "employee_email",
                   "employee_dep_id", "employee_address_id"),
                  lambda i: stage_dim_employees(i.sources.employees, i.addresses, i.load_date)),
    DimensionSpec("dim_branch", ("branch_id",), ("branch_name", "address_id", "manager_id"),
                  lambda i: stage_dim_branch(i.sources.branches, i.addresses, i.load_date)),
    DimensionSpec("dim_pmnt_channel", ("channel_id",), ("channel_name", "channel_description"),
                  lambda i: stage_dim_pmnt_channel(
                      i.sources.code_table("payment_channels", PAYMENT_CHANNELS), i.sources.payments, i.load_date)),
    DimensionSpec("dim_bank", ("bank_id",), ("bank_name", "swift_code", "country_id"),
                  lambda i: stage_dim_bank(i.sources.partner_banks, i.load_date)),
    DimensionSpec("dim_pmnt_type", ("pmnt_type_id",), ("pmnt_type_name", "pmnt_type_description"),
                  lambda i: stage_dim_pmnt_type(
                      i.sources.code_table("payment_types", PAYMENT_TYPES), i.sources.payments, i.load_date)),
    DimensionSpec("dim_departments", ("dep_id",), ("dep_name", "dep_desc"),
                  lambda i: stage_dim_departments(i.sources.bank_departments, i.load_date)),
    DimensionSpec("dim_interest_type", ("intrst_type_id",), ("intrst_type_code", "intrst_period"),
                  lambda i: stage_dim_interest_type(
                      i.sources.code_table("reference_interest_types", INTEREST_TYPES), i.sources.bank_accounts, i.load_date)),
    DimensionSpec("dim_currency", ("currency_id",), ("currency_code", "currency_name"),
                  lambda i: stage_dim_currency(i.sources.reference_currencies, i.load_date)),
    DimensionSpec("dim_customer", customers.CUSTOMER_KEYS, customers.CUSTOMER_TRACKED,
                  lambda i: scd2.stage(customers.customer_dimension_rows(i.customer_source),
                                       i.load_date)),
    DimensionSpec("dim_account", ("account_id",),
                  ("account_iban", "opening_date", "closing_date", "currency_id"),
                  lambda i: stage_dim_account(i.sources.bank_accounts, i.load_date)),
)

DIMENSIONS_BY_NAME = {spec.name: spec for spec in DIMENSIONS}

# Dimensions whose versions can end on a date from the source (termination,
# deactivation, closing); ``close_on_end_date`` tracks that end as a change.
END_DATED = ("dim_employees", "dim_branch", "dim_departments", "dim_account")

# The dimensions of a standard load.  The payment channel, payment type and interest
# type dimensions can be added; not every bank keeps code tables for them.
SOURCED_DIMENSIONS = ("dim_address", "dim_country", "dim_customer_type", "dim_risk_category",
                      "dim_employees", "dim_branch", "dim_bank", "dim_departments",
                      "dim_currency", "dim_customer", "dim_account")
