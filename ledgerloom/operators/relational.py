"""Relational building blocks shared by the plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table (rows) that is shipped to every task instead of
# shuffling the fact side.  Code lists (banks, countries, account types) sit
# far below it; customer- or account-sized tables never qualify.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (stops reading past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(fact: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact to a lookup, broadcasting the lookup only when its size is proven small.

    Above the bound the join falls back to a shuffle join chosen by Catalyst
    and adaptive execution (which still splits skewed fact keys).
    """
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return fact.join(side, on, how)


def latest_rows(df: DataFrame, keys: Sequence[str], order_col: str,
                keep_ties: bool = True) -> DataFrame:
    """Rows with the greatest ``order_col`` per key.

    ``keep_ties`` keeps every row that reaches the maximum; otherwise one row
    per key is kept, among ties the same one on every run.
    """
    w = Window.partitionBy(*keys)
    if keep_ties:
        return (df.withColumn("_latest", F.max(order_col).over(w))
                .where(F.col(order_col) == F.col("_latest")).drop("_latest"))
    ranked = w.orderBy(F.col(order_col).desc(), F.xxhash64(*df.columns))
    return (df.withColumn("_rank", F.row_number().over(ranked))
            .where(F.col("_rank") == 1).drop("_rank"))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))

