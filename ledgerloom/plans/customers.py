"""Customer source selection, KYC quarantine and the customer history dimension.

The customer system lands one full image of a customer per change
(``crm_customers``).  A dimension load at date D sees, per customer, the
newest image landed before D 00:00 UTC (ties all kept, exact copies once).
Rows whose KYC date text does not parse are set aside in a quarantine and
never reach a dimension; an older image does not stand in for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (as_date, day_start, is_bad_kyc_date, open_end,
                                        parse_kyc_date, utc_day)
from ledgerloom.functions.text import decode
from ledgerloom.operators import scd2
from ledgerloom.operators.relational import fits_broadcast, latest_rows

# Customer type code -> dimension id used on the customer row (exact codes).
CUSTOMER_TYPE_IDS = {"INDIVIDUAL": 1, "SME": 2, "CORPORATE": 3}
# Risk category code -> dimension id used on the customer row (exact codes).
RISK_CATEGORY_IDS = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "VERY_HIGH": 4}

CUSTOMER_KEYS = ("customer_id",)
CUSTOMER_TRACKED = ("name", "surname", "cnp_cui", "customer_type_id", "risk_category_id",
                    "last_kyc_date", "nationality_id", "relationship_manager_id")
CUSTOMER_COLUMNS = ("customer_id", "name", "surname", "cnp_cui", "customer_type_id",
                    "risk_category_id", "last_kyc_date", "address_id", "nationality_id",
                    "relationship_manager_id")
BAD_KYC_REASON = "BAD_KYC_DATE"


def customer_source_as_of(crm_customers: DataFrame, load_date) -> DataFrame:
    """Each customer's newest image landed before ``load_date`` 00:00 UTC."""
    landed = crm_customers.where(F.col("last_update") < day_start(load_date))
    return latest_rows(landed, ["customer_id"], "last_update", keep_ties=True).distinct()


def quarantine_rows(crm_customers: DataFrame) -> DataFrame:
    """Customer rows whose KYC date is present but not a real ``yyyy-M-d`` date."""
    return (crm_customers.where(is_bad_kyc_date("kyc_date"))
            .select("customer_id", "last_update", "kyc_date",
                    F.lit(BAD_KYC_REASON).alias("reason")))


def without_quarantined(rows: DataFrame) -> DataFrame:
    return rows.where(~is_bad_kyc_date("kyc_date"))


def _dimension_exprs():
    return [
        F.col("customer_id"),
        F.col("first_name").alias("name"),
        F.col("last_name").alias("surname"),
        F.col("cnp_cui"),
        decode("customer_type", CUSTOMER_TYPE_IDS, 0).cast("int").alias("customer_type_id"),
        decode("risk_category", RISK_CATEGORY_IDS, 0).cast("int").alias("risk_category_id"),
        parse_kyc_date("kyc_date").alias("last_kyc_date"),
        F.col("customer_id").alias("address_id"),
        F.col("country_id").alias("nationality_id"),
        F.col("relationship_manager_id"),
    ]


def customer_dimension_rows(source: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Map customer images to dimension columns (no validity yet); bad rows dropped.

    ``carry`` names extra source columns to keep in front (used by the replay).
    """
    return without_quarantined(source).select(*carry, *_dimension_exprs())


def stage_dim_customer(crm_customers: DataFrame, load_date) -> DataFrame:
    """The rows one customer dimension load at ``load_date`` stages."""
    source = customer_source_as_of(crm_customers, load_date)
    return scd2.stage(customer_dimension_rows(source), load_date)


def dim_customer(crm_customers: DataFrame, load_date) -> DataFrame:
    """First load of the customer history on an empty target."""
    return stage_dim_customer(crm_customers, load_date)


def merge_dim_customer(history: DataFrame | None, crm_customers: DataFrame,
                       load_date) -> DataFrame:
    """One customer dimension load merged into an existing history."""
    staged = stage_dim_customer(crm_customers, load_date)
    return scd2.scd2_merge(history, staged, CUSTOMER_KEYS, CUSTOMER_TRACKED, load_date)


def load_days(crm_customers: DataFrame) -> DataFrame:
    """One load date per UTC landing day of customer images: the day after it."""
    return (crm_customers.select(F.date_add(utc_day("last_update"), 1).alias("load_date"))
            .distinct())


def customer_history_replay(crm_customers: DataFrame) -> DataFrame:
    """The customer history after one daily load per landing day, computed in one pass.

    Running the merge for every load day in turn costs one multi-join job per
    day.  The same result follows from each customer's own image sequence:

    * a customer's *step* on landing day u is its newest image(s) of that day,
      staged from load day E = u + 1 until its next step (quarantined rows
      removed; a step with no good row stages nothing);
    * a step with one tracked value is one *event* at E; a step with several
      differing rows (tied images) repeats at every load day until the next
      step, because every load expires and reinserts them;
    * an event *inserts* its rows unless it has one value that the previous
      event's values contain (then matching open rows survive, others end);
    * an inserted row ends the day before the next inserting event, or the day
      before the first non-inserting event of its segment if its value differs
      from that event's value, or stays open.

    All of it is window functions partitioned by customer plus one join with
    the list of load days, whose size is bounded by the calendar, not by data.
    """
    images = crm_customers.distinct().withColumn("_landed", utc_day("last_update"))
    steps = latest_rows(images, ["customer_id", "_landed"], "last_update", keep_ties=True)
    steps = steps.withColumn("_step", F.date_add("_landed", 1))
    return _replay(steps, list(CUSTOMER_TRACKED))


def _replay(steps: DataFrame, tracked: list[str]) -> DataFrame:
    step_rows = customer_dimension_rows(steps, carry=("_step",))
    dim_cols = list(CUSTOMER_COLUMNS)
    value = F.struct(*[F.col(c) for c in tracked])
    step_rows = step_rows.withColumn("_value", value)

    per_step = (steps.select("customer_id", "_step").distinct()
                .join(step_rows.groupBy("customer_id", "_step")
                      .agg(F.array_sort(F.collect_set("_value")).alias("_values")),
                      ["customer_id", "_step"], "left"))
    by_customer = Window.partitionBy("customer_id").orderBy("_step")
    per_step = per_step.withColumn("_next_step", F.lead("_step").over(by_customer))

    nonempty = per_step.where(F.col("_values").isNotNull())
    single = (nonempty.where(F.size("_values") == 1)
              .select("customer_id", "_step", F.col("_step").alias("_event"), "_values"))
    multi = nonempty.where(F.size("_values") > 1)
    days = load_days_from_steps(steps)
    days_side = F.broadcast(days) if fits_broadcast(days) else days
    repeated = (multi.join(days_side,
                           (days_side["load_date"] >= multi["_step"])
                           & (multi["_next_step"].isNull()
                              | (days_side["load_date"] < multi["_next_step"])),
                           "inner")
                .select("customer_id", "_step", F.col("load_date").alias("_event"), "_values"))
    events = single.unionByName(repeated)

    by_event = Window.partitionBy("customer_id").orderBy("_event")
    after = by_event.rowsBetween(1, Window.unboundedFollowing)
    events = events.withColumn("_prev_values", F.lag("_values").over(by_event))
    events = events.withColumn(
        "_inserts",
        (F.size("_values") > 1) | F.col("_prev_values").isNull()
        | ~F.array_contains("_prev_values", F.col("_values")[0]))
    events = (events
              .withColumn("_next_insert", F.min(F.when(F.col("_inserts"), F.col("_event")))
                          .over(after))
              .withColumn("_next_keep", F.min(F.when(~F.col("_inserts"), F.col("_event")))
                          .over(after))
              .withColumn("_keep_value", F.first(F.when(~F.col("_inserts"), F.col("_values")[0]),
                                                 ignorenulls=True).over(after)))
    inserting = events.where("_inserts").select(
        "customer_id", "_step", "_event", "_next_insert",
        F.when(F.col("_next_keep").isNotNull()
               & (F.col("_next_insert").isNull() | (F.col("_next_keep") < F.col("_next_insert"))),
               F.col("_next_keep")).alias("_keep_day"),
        "_keep_value")

    inserted = inserting.join(step_rows, ["customer_id", "_step"], "inner")
    ends_early = F.col("_keep_day").isNotNull() & ~F.col("_value").eqNullSafe(F.col("_keep_value"))
    valid_until = (F.when(ends_early, F.date_sub("_keep_day", 1))
                   .when(F.col("_next_insert").isNotNull(), F.date_sub("_next_insert", 1))
                   .otherwise(open_end()))
    return inserted.select(*dim_cols, F.col("_event").alias(scd2.VALID_FROM),
                           valid_until.alias(scd2.VALID_UNTIL))


def load_days_from_steps(steps: DataFrame) -> DataFrame:
    return steps.select(F.col("_step").alias("load_date")).distinct()


def replay_sequentially(crm_customers: DataFrame, days: list) -> DataFrame:
    """Reference replay: one merge per load day in order (small inputs only)."""
    history = None
    for d in sorted(as_date(x) for x in days):
        history = merge_dim_customer(history, crm_customers, d).hint("rebalance").checkpoint()
    return history
