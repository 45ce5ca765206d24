"""Grouping holder cards that belong to one person or household.

Clusters are connected components of the graph whose nodes are cards and whose links are
shared keys (SSN, normalised email, formatted phone). Rather than emitting card pairs,
each card is a member of its key groups, and labels propagate through the groups: every
group takes the smallest label of its members, every card the smallest label of its
groups and then of its label's own label (pointer jumping), and the card that names a label
the smallest one offered to any card of it, until nothing changes. All are aggregations with
partial aggregation, so a key shared by a very large share of the cards never lands whole in
one task. Labels are checkpointed every round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.session import ensure_checkpoint_dir


def card_key_memberships(holders: DataFrame) -> DataFrame:
    """(CREDIT_CARD_NO, KEY) for every non-NULL linking key of every card."""
    keys = [
        F.when(F.col("SSN").isNotNull(), F.concat(F.lit("ssn:"), F.col("SSN").cast("string"))),
        F.when(F.col("CUST_EMAIL").isNotNull(), F.concat(F.lit("email:"), F.lower(F.trim(F.col("CUST_EMAIL"))))),
        F.when(F.col("CUST_PHONE").isNotNull(), F.concat(F.lit("phone:"), F.col("CUST_PHONE"))),
    ]
    return (holders.select("CREDIT_CARD_NO", F.explode(F.array(*keys)).alias("KEY"))
                   .filter(F.col("KEY").isNotNull()).distinct())


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label each node (column NODE) with the smallest NODE of its component.

    ``memberships`` holds (NODE, KEY); nodes sharing a KEY are linked."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    members = memberships.select("NODE", "KEY").checkpoint()
    labels = nodes.select("NODE", F.col("NODE").alias("LABEL")).distinct().checkpoint()
    while True:
        group_label = (members.join(labels, "NODE").groupBy("KEY").agg(F.min("LABEL").alias("GL")))
        offered = (members.join(group_label, "KEY").groupBy("NODE").agg(F.min("GL").alias("OFFER")))
        stepped = (labels.join(offered, "NODE", "left")
                         .select("NODE", F.least("LABEL", F.coalesce("OFFER", "LABEL")).alias("NEW"), "LABEL"))
        # Pointer jumping: a node also takes its label's label, so chains shorten
        # geometrically instead of by one hop per round.
        # The node that a label names also takes the smallest label offered to any node of
        # that label: whole groups join at once, in whatever order a chain is numbered.
        hooked = (stepped.groupBy(F.col("LABEL").alias("NODE")).agg(F.min("NEW").alias("HOOK")))
        stepped = (stepped.join(hooked, "NODE", "left")
                          .select("NODE", F.least("NEW", F.coalesce("HOOK", "NEW")).alias("NEW"), "LABEL"))
        jump = stepped.select(F.col("NODE").alias("J_NODE"), F.col("NEW").alias("J_NEW"))
        updated = (stepped.join(jump, stepped["NEW"] == jump["J_NODE"], "left")
                          .select("NODE", F.least("NEW", F.coalesce("J_NEW", "NEW")).alias("NEW"), "LABEL"))
        updated = updated.checkpoint()
        changed = updated.filter(F.col("NEW") != F.col("LABEL")).limit(1).count()
        labels = updated.select("NODE", F.col("NEW").alias("LABEL"))
        if changed == 0:
            return labels


def identity_clusters(holders: DataFrame) -> DataFrame:
    nodes = holders.select(F.col("CREDIT_CARD_NO").alias("NODE"))
    members = card_key_memberships(holders).withColumnRenamed("CREDIT_CARD_NO", "NODE")
    labels = connected_components(nodes, members)
    sizes = labels.groupBy("LABEL").agg(F.count(F.lit(1)).alias("CLUSTER_SIZE"))
    return (labels.join(sizes, "LABEL")
                  .select(F.col("NODE").alias("CREDIT_CARD_NO"), F.col("LABEL").alias("CLUSTER_ID"), "CLUSTER_SIZE"))
