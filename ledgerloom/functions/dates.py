"""Date expressions: keys, calendar names, strict text-to-date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom import OPEN_END

# Layout a KYC date must have: four-digit year, one- or two-digit month and
# day, separated by '-'.  Anything else (blanks, DD.MM.YYYY, empty) is bad.
KYC_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def as_date(value) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def open_end() -> Column:
    """The ``valid_until`` of a version that is still current."""
    return F.lit(as_date(OPEN_END))


def date_key(col) -> Column:
    """A date as a ``yyyyMMdd`` integer; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key_of(value) -> int:
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def month_key(col) -> Column:
    """``year * 100 + month`` of a date; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def padded_name(col: Column, pattern: str, width: int = 9) -> Column:
    """A full English month or day name, blank-padded to ``width`` characters."""
    return F.rpad(F.date_format(col, pattern), width, " ")


def is_month_end(col: Column) -> Column:
    return (col == F.last_day(col)).cast("int")


def parse_kyc_date(col) -> Column:
    """Parse ``yyyy-M-d`` text strictly: wrong layouts and impossible dates give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(KYC_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def is_bad_kyc_date(col) -> Column:
    """True for a non-NULL KYC date text that does not parse as a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_kyc_date(c).isNull()


def utc_day(col) -> Column:
    """The UTC calendar date of a timestamp (the session clock is UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def day_start(value) -> Column:
    """Midnight UTC at the start of a date, as a timestamp literal."""
    d = as_date(value)
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))
