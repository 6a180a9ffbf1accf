"""Queries over customer history: integrity checks, load-to-load changes, as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import open_end
from ledgerloom.operators import scd2
from ledgerloom.plans.customers import CUSTOMER_TRACKED
from ledgerloom.plans.payments import completed_payments


def scd2_integrity_check(history: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys with several open versions, overlapping validity or inverted intervals.

    Overlaps are found without pairing rows: with a key's valid intervals
    sorted by start, a row overlaps another exactly when an earlier row ends
    on or after its start, or the next row starts on or before its end.
    """
    vf, vu = F.col(scd2.VALID_FROM), F.col(scd2.VALID_UNTIL)
    rows = history.select(key, scd2.VALID_FROM, scd2.VALID_UNTIL)
    multiple_open = (rows.where(vu == open_end()).groupBy(key)
                     .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                     .withColumn("problem", F.lit("MULTIPLE_OPEN")))
    inverted = (rows.where(vu < vf).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("problem", F.lit("INVERTED")))
    proper = rows.where(vu >= vf)
    order = Window.partitionBy(key).orderBy(scd2.VALID_FROM, scd2.VALID_UNTIL)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = proper.select(
        key,
        ((F.max(vu).over(earlier) >= vf) | (F.lead(vf).over(order) <= vu)).alias("_overlaps"))
    overlap = (flagged.where("_overlaps").groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("problem", F.lit("OVERLAP")))
    return (multiple_open.unionByName(inverted).unionByName(overlap)
            .select(key, "problem", F.col("rows").cast("bigint").alias("rows")))


def _as_text(col: str, data_type: str) -> F.Column:
    if data_type == "date":
        return F.date_format(F.col(col), "yyyy-MM-dd")
    return F.col(col).cast("string")


def customer_changes(open_rows: DataFrame, staged: DataFrame,
                     tracked=CUSTOMER_TRACKED) -> DataFrame:
    """Tracked columns that differ between a customer's single open row and single staged row."""
    single_open = (open_rows.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))
                   .where("_n = 1").drop("_n"))
    single_staged = (staged.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("customer_id")))
                     .where("_n = 1").drop("_n"))
    types = dict(open_rows.dtypes)
    o = single_open.select("customer_id", *[F.col(c).alias(f"_old_{c}") for c in tracked])
    s = single_staged.select("customer_id", *[F.col(c).alias(f"_new_{c}") for c in tracked])
    pairs = o.join(s, "customer_id", "inner")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 _as_text(f"_old_{c}", types[c]).alias("old_value"),
                 _as_text(f"_new_{c}", types[c]).alias("new_value"),
                 (~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))).alias("_differs"))
        for c in tracked])
    return (pairs.select("customer_id", F.explode(cells).alias("_c"))
            .where("_c._differs")
            .select("customer_id", "_c.column_name", "_c.old_value", "_c.new_value"))


def customer_history_as_of(history: DataFrame, as_of) -> DataFrame:
    """The customer versions in force on ``as_of``, for point-in-time joins.

    ``valid_until`` is the last day a version holds (open versions carry the
    far-future end), so a version is in force when its interval contains the
    day.  A plain filter on the history: it keeps the history's partitioning
    and adds no shuffle.  Tied images of one instant stay separate rows.
    """
    day = F.lit(as_of).cast("date")
    return history.where((F.col(scd2.VALID_FROM) <= day) & (F.col(scd2.VALID_UNTIL) >= day))


def payments_with_customer_as_of(payments: DataFrame, crm_customers: DataFrame) -> DataFrame:
    """Each completed payment with the payer's customer version recorded on its day.

    An as-of join: every distinct customer image gets the interval until the
    next image of that customer, and a payment matches the image(s) whose
    interval holds the end of its transaction day.  Tied images share an
    interval, so each gives its own row; the join never pairs a payment with
    more than the tied images that win.
    """
    images = crm_customers.distinct()
    times = images.select("customer_id", "last_update").distinct()
    nxt = Window.partitionBy("customer_id").orderBy("last_update")
    spans = times.withColumn("_until", F.lead("last_update").over(nxt))
    versions = (images.join(spans, ["customer_id", "last_update"], "inner")
                .select(F.col("customer_id").alias("_cid"), "customer_type", "risk_category",
                        F.col("last_update").alias("version_time"), "_until"))
    paid = completed_payments(payments).select(
        "payment_id", "transaction_date", "customer_id", "amount",
        F.to_timestamp(F.date_add("transaction_date", 1)).alias("_cut"))
    cond = ((paid["customer_id"] == versions["_cid"])
            & (versions["version_time"] < paid["_cut"])
            & (versions["_until"].isNull() | (versions["_until"] >= paid["_cut"])))
    return paid.join(versions, cond, "left").select(
        "payment_id", "transaction_date", "customer_id", "amount", "customer_type",
        "risk_category", "version_time")

