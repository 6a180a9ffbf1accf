"""Check-digit rules for account and customer identifiers, as column expressions.

Everything stays inside Spark's expression engine (higher-order functions over
the characters), so the checks run in whole-stage code over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import squeeze_upper

# Weights of the Romanian personal numeric code (CNP) check digit, applied to
# its first 12 digits.
CNP_WEIGHTS = (2, 7, 9, 1, 4, 6, 3, 5, 8, 2, 7, 9)
# Weights of the Romanian company code (CUI) check digit, applied to the
# digits before the last one, right-aligned.
CUI_WEIGHTS = (7, 5, 3, 2, 1, 7, 5, 3, 2)


def _digit(s: Column, pos: int) -> Column:
    return F.substring(s, pos, 1).cast("int")


def iban_normalized(col) -> Column:
    return squeeze_upper(col)


def iban_is_valid(col) -> Column:
    """ISO 13616: length 15-34, two letters, two digits, alphanumeric, mod 97 == 1."""
    s = F.col(col) if isinstance(col, str) else col
    shape_ok = (F.length(s).between(15, 34)
                & s.rlike(r"^[A-Z]{2}[0-9]{2}[A-Z0-9]+$"))
    rotated = F.concat(F.substring(s, 5, 1 << 30), F.substring(s, 1, 4))
    # A..Z become 10..35; digits stay; the running remainder keeps the number small.
    chars = F.split(rotated, "")
    numeric = F.transform(chars, lambda ch: F.when(ch.rlike("[A-Z]"),
                                                   (F.ascii(ch) - 55).cast("string"))
                          .otherwise(ch))
    digits = F.split(F.array_join(numeric, ""), "")
    remainder = F.aggregate(digits, F.lit(0).cast("int"),
                            lambda acc, d: (acc * 10 + d.cast("int")) % 97)
    return F.when(s.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(shape_ok & (remainder == 1), F.lit(False)))


def customer_code(col="cnp_cui") -> Column:
    """Blanks trimmed, upper-cased, one leading ``RO`` removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.upper(F.trim(c)), "^RO", "")


def code_kind(code: Column) -> Column:
    return (F.when(code.rlike(r"^[0-9]{13}$"), F.lit("CNP"))
            .when(code.rlike(r"^[0-9]{2,10}$"), F.lit("CUI"))
            .otherwise(F.lit("OTHER")))


def cnp_is_valid(code: Column) -> Column:
    total = sum((_digit(code, i + 1) * w for i, w in enumerate(CNP_WEIGHTS)), F.lit(0))
    check = total % 11
    check = F.when(check == 10, F.lit(1)).otherwise(check)
    return check == _digit(code, 13)


def cui_is_valid(code: Column) -> Column:
    body = F.lpad(code.substr(F.lit(1), F.length(code) - 1), len(CUI_WEIGHTS), "0")
    total = sum((_digit(body, i + 1) * w for i, w in enumerate(CUI_WEIGHTS)), F.lit(0))
    check = (total * 10) % 11
    check = F.when(check == 10, F.lit(0)).otherwise(check)
    return check == F.substring(code, -1, 1).cast("int")


def code_is_valid(code: Column) -> Column:
    kind = code_kind(code)
    return (F.when(kind == "CNP", cnp_is_valid(code))
            .when(kind == "CUI", cui_is_valid(code))
            .otherwise(F.lit(False)))
