"""Type-2 slowly changing dimension merge.

A history table holds versions of an entity with inclusive ``valid_from`` and
``valid_until`` dates; ``valid_until = 9999-12-31`` marks the open (current)
version.  A load stages the entity's current source rows and merges them:

1. *expire*: an open version whose key matches a staged row that differs in a
   tracked column (NULL equal to NULL) ends on the day before the load date;
2. *insert*: every staged row whose key has no open version left is added,
   starting on the load date and ending on the staged ``valid_until``.

Keys compare with ``=``, so a NULL key never matches and is inserted again on
every load.  Several staged rows for one key expire the open version once and
are all inserted.  Open versions without a staged row stay open.  Closed
versions pass through untouched, so the join work is limited to open rows.

The merge is a pure function from the old history to the new one.  Open versions and
staged rows meet once, grouped by key, and every row gets its fate there: so both are
read once and shuffled once, whatever it costs to compute the staged rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date, open_end

VALID_FROM = "valid_from"
VALID_UNTIL = "valid_until"


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions: ``valid_until = 9999-12-31``."""
    return history.where(F.col(VALID_UNTIL) == open_end())


def closed_rows(history: DataFrame) -> DataFrame:
    return history.where(~(F.col(VALID_UNTIL) == open_end()) | F.col(VALID_UNTIL).isNull())


def changed(left: str, right: str, tracked: Sequence[str]) -> Column:
    """True when any tracked column of two aliased frames differs, NULL equal to NULL."""
    if not tracked:
        return F.lit(False)
    return reduce(lambda a, b: a | b,
                  [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in tracked])


def _key_match(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in keys])


def valid_until_from_date(end_date) -> Column:
    """A version ends on a date taken from the source, or stays open."""
    c = F.col(end_date) if isinstance(end_date, str) else end_date
    return F.coalesce(c, open_end())


def valid_until_from_flag(inactive: Column, load_date) -> Column:
    """A version flagged inactive ends on the load date itself; NULL stays open."""
    return F.when(inactive, F.lit(as_date(load_date))).otherwise(open_end())


def stage(rows: DataFrame, load_date, valid_until: Column | None = None) -> DataFrame:
    """Stamp staged rows with ``valid_from = load_date`` and their ``valid_until``."""
    return rows.select("*",
                       F.lit(as_date(load_date)).alias(VALID_FROM),
                       (valid_until if valid_until is not None else open_end()).alias(VALID_UNTIL))


def scd2_expire(history: DataFrame, staged: DataFrame, keys: Sequence[str],
                tracked: Sequence[str], load_date) -> tuple[DataFrame, DataFrame]:
    """Split open versions into (expired, survivors); expired ones end on D - 1."""
    open_rows = current_rows(history).alias("_open")
    s = staged.select(*keys, *tracked).alias("_staged")
    hit = _key_match("_open", "_staged", keys) & changed("_open", "_staged", tracked)
    expired = (open_rows.join(s, hit, "left_semi")
               .withColumn(VALID_UNTIL, F.date_sub(F.lit(as_date(load_date)), 1)))
    survivors = open_rows.join(s, hit, "left_anti")
    return expired, survivors


def scd2_insert(staged: DataFrame, survivors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Staged rows whose key has no open version left."""
    s = survivors.select(*keys).alias("_survivor")
    return staged.alias("_staged").join(s, _key_match("_staged", "_survivor", keys), "left_anti")


def scd2_merge(history: DataFrame | None, staged: DataFrame, keys: Sequence[str],
               tracked: Sequence[str], load_date) -> DataFrame:
    """The whole history after merging ``staged`` at ``load_date``.

    ``staged`` carries the dimension columns plus ``valid_from`` and
    ``valid_until`` (see :func:`stage`).  ``history`` may be None for an
    empty target, in which case the staged rows are the history.
    """
    columns = staged.columns
    if history is None:
        return staged
    history = history.select(*columns)
    live = (current_rows(history).withColumn("_staged", F.lit(False))
            .unionByName(staged.withColumn("_staged", F.lit(True))))
    # a NULL key matches nothing; such rows are spread so that they don't form one group
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    spread = F.when(has_key, F.lit(0)).otherwise(F.pmod(F.xxhash64(*columns), F.lit(1024)))
    value = F.struct(*(F.col(c) for c in tracked)) if tracked else F.lit(0)
    by_key = Window.partitionBy(*keys, "_spread")
    met = (live.withColumn("_spread", spread).withColumn("_value", value)
           .withColumn("_new", F.collect_set(F.when(F.col("_staged") & has_key, F.col("_value"))).over(by_key))
           .withColumn("_expired", ~F.col("_staged") & F.exists("_new", lambda v: ~v.eqNullSafe(F.col("_value"))) & has_key)
           .withColumn("_kept", F.max(~F.col("_staged") & ~F.col("_expired") & has_key).over(by_key)))
    decided = (met.where(~F.col("_staged") | ~F.col("_kept"))
               .withColumn(VALID_UNTIL, F.when(F.col("_expired"), F.date_sub(F.lit(as_date(load_date)), 1))
                           .otherwise(F.col(VALID_UNTIL))))
    return closed_rows(history).unionByName(decided.select(*columns))
