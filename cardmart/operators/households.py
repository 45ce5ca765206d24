"""What is known of each household: its cards, contact, card spend and loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LAST = (1 << 63) - 1


def household_profile(clusters: DataFrame, holders: DataFrame, transactions: DataFrame, applications: DataFrame) -> DataFrame:
    """One row per cluster of holder cards (CREDIT_CARD_NO, CLUSTER_ID).

    The contact is the holder updated last, the smallest card among equals. Transactions count by card,
    applications by their applicant's SSN; cards that share an SSN are in one cluster, so none counts
    twice. Both are summed per card or SSN before they meet the clusters. Households without
    transactions or loans have counts of 0."""
    spend = transactions.groupBy("CREDIT_CARD_NO").agg(
        F.count(F.lit(1)).alias("N"), F.sum("TRANSACTION_VALUE").alias("AMOUNT"), F.max("TIMEID").alias("LAST"))
    newest_first = F.struct(F.coalesce(-F.unix_micros("LAST_UPDATED"), F.lit(_LAST)), F.col("CREDIT_CARD_NO"))
    contact = F.struct("CREDIT_CARD_NO", "CUST_EMAIL", "CUST_PHONE", "CUST_ZIP")
    members = holders.join(clusters.select("CREDIT_CARD_NO", "CLUSTER_ID"), "CREDIT_CARD_NO")
    cards = members.join(spend, "CREDIT_CARD_NO", "left").groupBy("CLUSTER_ID").agg(
        F.count(F.lit(1)).alias("CARD_COUNT"), F.min_by(contact, newest_first).alias("CONTACT"),
        F.coalesce(F.sum("N"), F.lit(0)).alias("TRANSACTION_COUNT"),
        F.coalesce(F.sum("AMOUNT"), F.lit(0)).cast("decimal(28,2)").alias("TOTAL_AMOUNT"), F.max("LAST").alias("LAST_TIMEID"))

    approved = F.col("APPLICATION_STATUS") == "Approved"
    loans = (applications.filter("CUST_SSN IS NOT NULL").select("APPLICATION_ID", "CUST_SSN", approved.alias("APPROVED")).distinct()
             .groupBy("CUST_SSN").agg(F.count(F.lit(1)).alias("APPLIED"), F.count_if("APPROVED").alias("APPROVED")))
    people = members.filter("SSN IS NOT NULL").select("CLUSTER_ID", F.col("SSN").cast("long").alias("CUST_SSN")).distinct()
    people = people.join(loans, "CUST_SSN", "left").groupBy("CLUSTER_ID").agg(
        F.count(F.lit(1)).alias("SSN_COUNT"), F.sum("APPLIED").alias("APPLIED"), F.sum("APPROVED").alias("APPROVED"))

    def known(name: str, alias: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(alias)

    return cards.join(people, "CLUSTER_ID", "left").select(
        "CLUSTER_ID", "CARD_COUNT", known("SSN_COUNT", "SSN_COUNT"), F.col("CONTACT.CREDIT_CARD_NO").alias("CONTACT_CARD_NO"),
        "CONTACT.CUST_EMAIL", "CONTACT.CUST_PHONE", "CONTACT.CUST_ZIP", "TRANSACTION_COUNT", "TOTAL_AMOUNT", "LAST_TIMEID",
        known("APPLIED", "LOAN_APPLICATIONS"), known("APPROVED", "LOANS_APPROVED"))
