"""Money handling: amounts are fixed to cents as decimal(18,2)."""

from __future__ import annotations

from pyspark.sql import Column


def to_cents(amount: Column) -> Column:
    """decimal(18,2), rounded half away from zero from the shortest decimal text of the double
    (so 12.345 gives 12.35); NULL stays NULL."""
    return amount.cast("string").try_cast("decimal(18,2)")
