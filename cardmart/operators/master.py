"""The holder master: a table that merges delivered records and requested edits by their own times.

For each delivered card number it remembers the latest record and, for every field, the latest edit.
Both are maxima, so changes may arrive in any order, be split into any runs and come again: the table
is the same. Edits of cards that no record has named yet wait in it until one does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.cleaning import clean_cardholders
from cardmart.operators.updates import ssn_value_ok
from cardmart.schemas import EDITABLE_FIELDS, HOLDER_COLUMNS

_RECORD_FIELDS = [c for c in HOLDER_COLUMNS if c not in ("CREDIT_CARD_NO", "LAST_UPDATED")]
# The time comes first and the other fields in table order, so that the greatest record is the current one.
_RECORD = "struct<LAST_UPDATED:timestamp," + ",".join(f"{c}:{'int' if c == 'SSN' else 'string'}" for c in _RECORD_FIELDS) + ">"
_EDIT = "struct<EDITED_AT:timestamp,EDIT_SEQ:bigint,NEW_VALUE:string>"
_EDIT_COLUMNS = {name: f"LATEST_EDIT_{name}" for name in EDITABLE_FIELDS}
#: what the master remembers of each card
MEMORY_COLUMNS = ["SOURCE_CARD_NO", "LATEST_RECORD", *_EDIT_COLUMNS.values()]


def record_changes(raw_holders: DataFrame) -> DataFrame:
    """Delivered records as rows of the master's memory."""
    record = F.struct("LAST_UPDATED", *_RECORD_FIELDS).cast(_RECORD)
    none = [F.lit(None).cast(_EDIT).alias(c) for c in _EDIT_COLUMNS.values()]
    return clean_cardholders(raw_holders).select(F.col("CREDIT_CARD_NO").alias("SOURCE_CARD_NO"), record.alias("LATEST_RECORD"), *none)


def edit_changes(edits: DataFrame) -> DataFrame:
    """Valid edits as rows of the master's memory; edits of unknown fields and SSNs that aren't numbers are left out."""
    edit = F.struct("EDITED_AT", "EDIT_SEQ", "NEW_VALUE").cast(_EDIT)
    valid = edits.filter(F.col("FIELD").isin(*EDITABLE_FIELDS) & ((F.col("FIELD") != "SSN") | ssn_value_ok()))
    return valid.select(F.col("CREDIT_CARD_NO").alias("SOURCE_CARD_NO"), F.lit(None).cast(_RECORD).alias("LATEST_RECORD"),
                        *[F.when(F.col("FIELD") == name, edit).alias(c) for name, c in _EDIT_COLUMNS.items()])


def merged(*changes: DataFrame) -> DataFrame:
    """One row per card from any number of memories and changes, in any order."""
    rows = reduce(DataFrame.unionByName, [c.select(*MEMORY_COLUMNS) for c in changes])
    return rows.groupBy("SOURCE_CARD_NO").agg(*[F.max(c).alias(c) for c in MEMORY_COLUMNS[1:]])


def with_current_fields(memory: DataFrame) -> DataFrame:
    """The memory with each card's current fields before it; they are NULL where no record has come yet.

    A field holds what its latest change set, an edit winning over a record of the same time."""
    recorded_at = F.col("LATEST_RECORD.LAST_UPDATED")
    known = F.col("LATEST_RECORD").isNotNull()

    def current(name: str):
        edit = F.col(_EDIT_COLUMNS[name])
        delivered = F.col("SOURCE_CARD_NO") if name == "CREDIT_CARD_NO" else F.col(f"LATEST_RECORD.{name}")
        later = edit.isNotNull() & ((edit.EDITED_AT >= recorded_at) | recorded_at.isNull() | F.lit(name == "CREDIT_CARD_NO"))
        value = edit.NEW_VALUE.try_cast("int") if name == "SSN" else edit.NEW_VALUE
        return F.when(known, F.when(later, value).otherwise(delivered)).alias(name)

    changed_at = F.greatest(recorded_at, *[F.col(c).EDITED_AT for c in _EDIT_COLUMNS.values()])
    fields = [F.when(known, changed_at).alias(c) if c == "LAST_UPDATED" else current(c) for c in HOLDER_COLUMNS]
    return memory.select("SOURCE_CARD_NO", *fields, *MEMORY_COLUMNS[1:])


def delivered_holders(master: DataFrame) -> DataFrame:
    """The master's holders, without cards that only edits have named."""
    return master.filter(F.col("LATEST_RECORD").isNotNull()).select("SOURCE_CARD_NO", *HOLDER_COLUMNS)


def shared_card_numbers(holders: DataFrame) -> DataFrame:
    """(CREDIT_CARD_NO, SOURCE_CARD_NO) of holders whose edits left them with a number that another has too."""
    held = holders.filter(F.col("CREDIT_CARD_NO").isNotNull()).select("CREDIT_CARD_NO", "SOURCE_CARD_NO")
    shared = held.groupBy("CREDIT_CARD_NO").agg(F.count(F.lit(1)).alias("HOLDERS")).filter("HOLDERS > 1")
    return held.join(shared.select("CREDIT_CARD_NO"), "CREDIT_CARD_NO", "left_semi")
