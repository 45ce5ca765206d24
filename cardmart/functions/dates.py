"""Day keys (TIMEID, 'yyyyMMdd' text) and calendar arithmetic on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _two_digits(c: Column) -> Column:
    s = c.cast("string")
    return F.when(c < 10, F.concat(F.lit("0"), s)).otherwise(s)


def timeid(year: Column, month: Column, day: Column) -> Column:
    """YEAR, then MONTH and DAY with a '0' prefixed below 10; no calendar check; NULL if any
    part is NULL."""
    return F.concat(year.cast("string"), _two_digits(month), _two_digits(day))


def year_month(tid: Column) -> Column:
    """The billing month 'yyyyMM': the first six characters of a day key."""
    return F.when(tid.isNotNull(), tid.substr(1, 6))


def timeid_date(tid: Column) -> Column:
    """The calendar date of a day key, or NULL if it is not a real date."""
    return F.when(tid.rlike(r"\A[0-9]{8}\z"), F.try_to_date(tid, "yyyyMMdd"))


def is_real_date(tid: Column) -> Column:
    return timeid_date(tid).isNotNull()


def purchase_date(year: Column, month: Column, day: Column) -> Column:
    """The purchase date from raw parts, NULL when they do not form a real calendar date."""
    return timeid_date(timeid(year, month, day))


def lateness_days(loaded_at: Column, day: Column) -> Column:
    """Whole days, rounded down, from midnight UTC of ``day`` to ``loaded_at``."""
    diff = F.unix_micros(loaded_at) - F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY)
    whole = (diff - F.pmod(diff, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return whole.cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    secs = F.unix_seconds(ts)
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(86400))) / 86400).cast("int"))
