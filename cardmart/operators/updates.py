"""Edits of holder records: single-field updates, card reassignment and batch edits.

Every change stamps LAST_UPDATED with a literal ``as_of`` so results are reproducible.
Results are new DataFrames; callers save them as a new snapshot (never by appending).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.params import parse_ssn
from cardmart.schemas import EDITABLE_FIELDS, HOLDER_COLUMNS

_INT32_DIGITS = r"\A[0-9]+\z"


class CardCollisionError(ValueError):
    """A change would give two different holders the same card number."""


def update_cardholder_field(holders: DataFrame, card_no: str, field: str, value, as_of) -> DataFrame:
    """Set ``field`` of the card's holder rows to ``value`` as typed and stamp ``as_of``."""
    if field not in EDITABLE_FIELDS or field == "CREDIT_CARD_NO":
        raise ValueError(f"unknown or non-updatable field {field!r}")
    new = F.lit(parse_ssn(value)).cast("int") if field == "SSN" else F.lit(value).cast("string")
    match = F.col("CREDIT_CARD_NO") == F.lit(card_no)
    return holders.withColumns({
        field: F.when(match, new).otherwise(F.col(field)),
        "LAST_UPDATED": F.when(match, F.lit(as_of).cast("timestamp")).otherwise(F.col("LAST_UPDATED")),
    }).select(*HOLDER_COLUMNS)


def reassign_card_number(holders: DataFrame, old_card: str, new_card: str, as_of) -> DataFrame:
    """Give the holder of ``old_card`` the number ``new_card``; refuse numbers already held."""
    if new_card != old_card and holders.filter(F.col("CREDIT_CARD_NO") == F.lit(new_card)).limit(1).count() > 0:
        raise CardCollisionError(f"card {new_card} already belongs to another holder")
    match = F.col("CREDIT_CARD_NO") == F.lit(old_card)
    return holders.withColumns({
        "CREDIT_CARD_NO": F.when(match, F.lit(new_card)).otherwise(F.col("CREDIT_CARD_NO")),
        "LAST_UPDATED": F.when(match, F.lit(as_of).cast("timestamp")).otherwise(F.col("LAST_UPDATED")),
    }).select(*HOLDER_COLUMNS)


def ssn_value_ok():
    """Whether an edit's NEW_VALUE can be an SSN: NULL, or ASCII digits that fit an int."""
    v = F.col("NEW_VALUE")
    return v.isNull() | (v.rlike(_INT32_DIGITS) & v.try_cast("int").isNotNull())


def classify_edits(holders: DataFrame, edits: DataFrame) -> DataFrame:
    """Every edit with OUTCOME: unknown_card, unknown_field, bad_value, superseded or applied."""
    cards = holders.select(F.col("CREDIT_CARD_NO").alias("H_CARD")).distinct()
    e = edits.join(cards, edits["CREDIT_CARD_NO"] == cards["H_CARD"], "left")
    fault = (F.when(F.col("H_CARD").isNull(), F.lit("unknown_card"))
              .when(~F.col("FIELD").isin(*EDITABLE_FIELDS), F.lit("unknown_field"))
              .when((F.col("FIELD") == "SSN") & ~ssn_value_ok(), F.lit("bad_value")))
    e = e.withColumn("FAULT", fault)
    winners = (e.filter(F.col("FAULT").isNull())
                .groupBy(F.col("CREDIT_CARD_NO").alias("W_CARD"), F.col("FIELD").alias("W_FIELD"))
                .agg(F.max("EDIT_SEQ").alias("W_SEQ")))
    j = e.join(winners, (e["CREDIT_CARD_NO"] == winners["W_CARD"]) & (e["FIELD"] == winners["W_FIELD"]), "left")
    outcome = F.coalesce(F.col("FAULT"),
                         F.when(F.col("W_SEQ") > F.col("EDIT_SEQ"), F.lit("superseded")).otherwise(F.lit("applied")))
    return j.select("EDIT_SEQ", "CREDIT_CARD_NO", "FIELD", "NEW_VALUE", outcome.alias("OUTCOME"))


def cardholder_edit_audit(holders: DataFrame, edits: DataFrame) -> DataFrame:
    return classify_edits(holders, edits).select("EDIT_SEQ", "CREDIT_CARD_NO", "FIELD", "OUTCOME")


def apply_cardholder_edits(holders: DataFrame, edits: DataFrame, as_of, check: bool = True) -> DataFrame:
    """Apply a batch of edits keyed by the card held before the batch; the valid edit with
    the highest EDIT_SEQ wins per card and field, NULL values set NULL.

    Raises ``CardCollisionError`` if two holders would end with the same card.
    """
    result = _edited_holders(holders, edits, as_of).select(*HOLDER_COLUMNS)
    if check:
        check_card_collisions(result)
    return result


def rekey_transactions(transactions: DataFrame, holders: DataFrame, edits: DataFrame, as_of) -> DataFrame:
    """Transactions with the card number and SSN that their holder has after the edits.

    The holder is the one who held the transaction's card before. The SSN only changes where it was the
    holder's; where an edit leaves no value, the transaction keeps its own. REKEYED tells whether either
    changed. Only holders whose card or SSN changed meet the transactions. Raises ``CardCollisionError``
    if two holders would end with the same card.
    """
    edited = _edited_holders(holders, edits, as_of)
    check_card_collisions(edited)
    new_card, new_ssn = F.col("CREDIT_CARD_NO"), F.col("SSN").cast("long")
    changes = (edited.filter((new_card != F.col("CARD_BEFORE")) | ~F.col("SSN").eqNullSafe(F.col("SSN_BEFORE")))
                     .select("CARD_BEFORE", "SSN_BEFORE", new_card.alias("CARD_AFTER"), new_ssn.alias("SSN_AFTER")))
    card = F.coalesce("CARD_AFTER", "CREDIT_CARD_NO")
    ssn = F.when(F.col("CUST_SSN") == F.col("SSN_BEFORE"), F.coalesce("SSN_AFTER", "CUST_SSN")).otherwise(F.col("CUST_SSN"))
    rekeyed = ~(card.eqNullSafe(F.col("CREDIT_CARD_NO")) & ssn.eqNullSafe(F.col("CUST_SSN")))
    return (transactions.join(changes, F.col("CREDIT_CARD_NO") == F.col("CARD_BEFORE"), "left")
                        .select("TRANSACTION_ID", card.alias("CREDIT_CARD_NO"), ssn.alias("CUST_SSN"), "TRANSACTION_VALUE", "TIMEID",
                                rekeyed.alias("REKEYED")))


def _edited_holders(holders: DataFrame, edits: DataFrame, as_of) -> DataFrame:
    """The holders after the edits, with CARD_BEFORE and SSN_BEFORE.

    The winning edits of a card are gathered into one map (at most twelve entries), joined
    to the holders, and applied in a single projection whatever the number of edits.
    """
    applied = classify_edits(holders, edits).filter(F.col("OUTCOME") == "applied")
    per_card = (applied.groupBy(F.col("CREDIT_CARD_NO").alias("E_CARD"))
                       .agg(F.map_from_entries(F.collect_list(F.struct("FIELD", "NEW_VALUE"))).alias("EDITS")))
    j = holders.join(per_card, holders["CREDIT_CARD_NO"] == per_card["E_CARD"], "left")
    edited = F.col("EDITS").isNotNull()

    def pick(name: str):
        has = edited & F.map_contains_key(F.col("EDITS"), F.lit(name))
        value = F.col("EDITS")[name]
        if name == "SSN":
            value = value.try_cast("int")
        return F.when(has, value).otherwise(F.col(name))

    cols = []
    for c in HOLDER_COLUMNS:
        if c == "LAST_UPDATED":
            cols.append(F.when(edited, F.lit(as_of).cast("timestamp")).otherwise(F.col(c)).alias(c))
        elif c in EDITABLE_FIELDS:
            cols.append(pick(c).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, F.col("CREDIT_CARD_NO").alias("CARD_BEFORE"), F.col("SSN").alias("SSN_BEFORE"))


def check_card_collisions(holders: DataFrame) -> None:
    """Raise if a non-NULL card number is held by two or more rows."""
    dup = (holders.filter(F.col("CREDIT_CARD_NO").isNotNull())
                  .groupBy("CREDIT_CARD_NO").count().filter(F.col("count") > 1).limit(1).collect())
    if dup:
        raise CardCollisionError(f"card {dup[0]['CREDIT_CARD_NO']} would be held by {dup[0]['count']} holders")
