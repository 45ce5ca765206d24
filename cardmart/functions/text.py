"""Text cleaning expressions for names, phones, addresses, timestamps and card numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.schemas import TRANSACTION_TYPES


def title_case(c: Column) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest.

    Hyphens and apostrophes do not start a word; spaces are kept as given.
    """
    return F.initcap(c)


def format_phone(c: Column) -> Column:
    """'(' chars 1-3 ')' chars 4-6 '-' the rest, by position with no length check; NULL stays NULL."""
    s = c.cast("string")
    return F.concat(
        F.lit("("), s.substr(1, 3), F.lit(")"), s.substr(4, 3), F.lit("-"),
        s.substr(F.lit(7), F.greatest(F.length(s), F.lit(1))),
    )


def full_street_address(street: Column, apt: Column) -> Column:
    """Street, a comma and the apartment with no space; NULL if either part is NULL."""
    return F.concat(street, F.lit(","), apt)


# A date, then optionally a time of hours and minutes, seconds with a fraction, and an offset.
_INSTANT = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"


def parse_instant(c: Column) -> Column:
    """ISO-8601 text with an offset or Z as that instant; zoneless text as UTC wall time, a
    date alone as its midnight.

    Any other text gives NULL. The result does not depend on the session time zone.
    """
    def part(group: int, missing: str) -> Column:
        found = F.regexp_extract(c, _INSTANT, group)
        return F.when(found == "", F.lit(missing)).otherwise(found)

    full = F.concat(part(1, ""), F.lit("T"), part(3, "00:00"), part(4, ":00"), part(6, "Z"))
    return F.when(c.rlike(_INSTANT), full).try_cast("timestamp")


def mask_card(c: Column) -> Column:
    """Every character but the last four replaced by '*', keeping the length; NULL stays NULL."""
    stars = F.greatest(F.length(c) - F.lit(4), F.lit(0))
    return F.concat(F.array_join(F.array_repeat(F.lit("*"), stars.cast("int")), ""),
                    c.substr(stars + F.lit(1), F.lit(4)))


def standard_type(c: Column) -> Column:
    """The canonical spelling of one of the eight transaction types, matched after trimming
    and case folding; NULL for anything else."""
    folded = F.lower(F.trim(c))
    expr = F.lit(None).cast("string")
    for name in reversed(TRANSACTION_TYPES):
        expr = F.when(folded == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr
