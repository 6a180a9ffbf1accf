"""Past balances and account statements, worked back from today's balance.

The bank stores only the balance of today.  A *movement* is what a completed payment
changes on an account: it takes amount and commission from the paying account, and
adds the amount to every own account that it reaches as an internal transfer.  The
balance on any earlier day is today's less all later movements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date
from ledgerloom.functions.text import squeeze_upper
from ledgerloom.operators.staging import Staging
from ledgerloom.plans.payments import SUM_TYPE, completed_payments


def _or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(SUM_TYPE)


def account_movements(payments: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """``(account_id, transaction_date, payment_id, incoming, payer_id, counterparty_account, moved)``.

    ``moved`` is what leaves or enters the account; payments without a date are left out.
    The newest rows are written once, since both sides of a transfer and later totals read them.
    """
    paid = Staging(payments.sparkSession, "movements").keep(
        completed_payments(payments).where(F.col("transaction_date").isNotNull())
        .select("payment_id", "transaction_date", "account_id", "counterparty_account", "amount", "commission"))
    common = ["transaction_date", "payment_id"]
    out = paid.select("account_id", *common, F.lit(False).alias("incoming"), F.col("account_id").alias("payer_id"),
                      "counterparty_account", (_or_zero("amount") + _or_zero("commission")).cast(SUM_TYPE).alias("moved"))
    sent = paid.select(*common, F.lit(True).alias("incoming"), F.col("account_id").alias("payer_id"),
                       "counterparty_account", _or_zero("amount").alias("moved"),
                       squeeze_upper("counterparty_account").alias("_iban"))
    own = bank_accounts.select("account_id", squeeze_upper("iban").alias("_iban"))
    return out.unionByName(sent.join(own, "_iban").select(*out.columns))


def month_end_balances(payments: DataFrame, bank_accounts: DataFrame, first_month, last_month) -> DataFrame:
    """Each open account's balance at the month ends of a range, with the month's movements.

    Movements are summed by account and month first, so an account with millions of
    payments has a few rows when its balances are worked out; all movements after the
    last month make one more row.
    """
    first, last = (F.last_day(F.lit(as_date(d))) for d in (first_month, last_month))
    after = F.last_day(F.date_add(last, 1))
    month = F.least(F.last_day("transaction_date"), after)
    sums = (account_movements(payments, bank_accounts).where(month >= first)
            .groupBy("account_id", month.alias("month_end"))
            .agg(F.sum(F.when(~F.col("incoming"), F.col("moved"))).cast(SUM_TYPE).alias("money_out"),
                 F.sum(F.when(F.col("incoming"), F.col("moved"))).cast(SUM_TYPE).alias("money_in")))
    ends = F.transform(F.sequence(F.trunc(first, "month"), F.trunc(after, "month"), F.expr("interval 1 month")), F.last_day)
    months = bank_accounts.select("account_id", "opening_date", "closing_date", "current_balance",
                                  F.explode(ends).alias("month_end"))
    rows = months.join(sums, ["account_id", "month_end"], "left").select(
        *months.columns, _or_zero("money_out").alias("money_out"), _or_zero("money_in").alias("money_in"))
    later = Window.partitionBy("account_id").orderBy(F.col("month_end").desc()).rowsBetween(Window.unboundedPreceding, -1)
    undone = F.coalesce(F.sum(F.col("money_out") - F.col("money_in")).over(later), F.lit(0))
    is_open = (F.col("opening_date") <= F.col("month_end")) & (
        F.col("closing_date").isNull() | (F.col("closing_date") >= F.col("month_end")))
    return (rows.withColumn("balance", (F.col("current_balance") + undone).cast(SUM_TYPE))
            .where(is_open & (F.col("month_end") <= last))
            .select("month_end", "account_id", "money_out", "money_in", "balance"))


def account_statements(payments: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Every movement of each account in order, with its line number and the balance after it.

    Lines are ordered by day, then payment, outgoing before incoming.  Running totals are
    taken within a day and, from one row for each day, over an account's days; so the
    largest group to sort is one account's day, not its whole history.
    """
    change = F.when(F.col("incoming"), F.col("moved")).otherwise(-F.col("moved")).cast(SUM_TYPE)
    payers = bank_accounts.select(F.col("account_id").alias("payer_id"), F.col("iban").alias("_payer_iban"))
    moved = account_movements(payments, bank_accounts).withColumn("change", change)
    columns = ["account_id", "transaction_date", "payment_id", "incoming", "change"]
    received = Staging(payments.sparkSession, "statements").keep(
        moved.where("incoming").join(payers, "payer_id", "left").select(*columns, F.col("_payer_iban").alias("counterparty")))
    lines = moved.where("NOT incoming").select(*columns, F.col("counterparty_account").alias("counterparty")).unionByName(received)
    whole = Window.partitionBy("account_id")
    earlier = whole.orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    days = (lines.groupBy("account_id", "transaction_date").agg(F.count(F.lit(1)).alias("_lines"), F.sum("change").alias("_sum"))
            .join(bank_accounts.select("account_id", "current_balance"), "account_id")
            .select("account_id", "transaction_date", F.coalesce(F.sum("_lines").over(earlier), zero).alias("_before"),
                    (F.col("current_balance") - F.sum("_sum").over(whole) + F.coalesce(F.sum("_sum").over(earlier), zero))
                    .cast(SUM_TYPE).alias("_opening")))
    within = Window.partitionBy("account_id", "transaction_date").orderBy("payment_id", "incoming")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lines.join(days, ["account_id", "transaction_date"]).select(
        "account_id", (F.col("_before") + F.row_number().over(within)).cast("long").alias("line"),
        "transaction_date", "payment_id", "counterparty", "change",
        (F.col("_opening") + F.sum("change").over(so_far)).cast(SUM_TYPE).alias("balance"))
