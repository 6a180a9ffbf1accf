"""Joins facts to the versions of a dimension that are valid on the fact's day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date
from ledgerloom.operators.scd2 import VALID_FROM, VALID_UNTIL


def join_valid_versions(facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str, day_col: str,
                        first_day, last_day) -> DataFrame:
    """``facts`` with the other columns of each version valid on ``day_col``, both ends included.

    A fact with several valid versions gives a row for each, one with none (or without a
    key) a row of NULLs.  ``first_day`` and ``last_day`` bound the facts' days; versions
    are listed once for every month of theirs between them, and facts meet those of their
    own month only.  So neither a key with many versions nor one with many facts is one
    group, and no fact is compared with its key's whole history.
    """
    first, last = F.lit(as_date(first_day)), F.lit(as_date(last_day))
    starts, ends = F.greatest(VALID_FROM, first), F.least(VALID_UNTIL, last)
    months = F.sequence(F.trunc(starts, "month"), F.trunc(ends, "month"), F.expr("interval 1 month"))
    carried = [c for c in versions.columns if c not in (version_key, VALID_FROM, VALID_UNTIL)]
    listed = versions.where(starts <= ends).select(
        F.col(version_key).alias("_key"), F.explode(months).alias("_month"),
        F.col(VALID_FROM).alias("_from"), F.col(VALID_UNTIL).alias("_until"), *carried)
    valid = ((F.col(fact_key) == F.col("_key")) & (F.trunc(day_col, "month") == F.col("_month"))
             & F.col(day_col).between(F.col("_from"), F.col("_until")))
    return facts.join(listed, valid, "left").select(*facts.columns, *carried)
