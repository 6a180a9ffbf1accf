"""Text expressions used by the dimensions and the data-quality jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(col) -> Column:
    """Upper-case the first character of every run of letters and digits.

    The rest of each run is lower-cased and all other characters are kept,
    so ``VERY_HIGH`` gives ``Very_High`` and `` INDIVIDUAL`` gives
    `` Individual`` (Spark's ``initcap`` splits on blanks only).  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                 F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def squeeze_upper(col) -> Column:
    """Remove all white space and upper-case (IBAN and account matching)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"\s+", ""))


def normalized_status(col="status") -> Column:
    """A payment status with surrounding blanks removed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def decode(col, mapping: dict, default) -> Column:
    """A simple CASE: exact, case-sensitive code to value; NULL takes ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, value in mapping.items():
        expr = (F.when(c == code, F.lit(value)) if expr is None
                else expr.when(c == code, F.lit(value)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
