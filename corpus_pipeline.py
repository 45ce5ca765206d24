"""From raw documents to training sequences.

Toxic documents go, then lines and whole documents that repeat earlier ones, then repeated passages
within what is left, and the rest is packed into sequences. Each stage reads what the one before has
stored, so a run that loses executors repeats little, and every stage's result can be looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.bytepair import tokenizer_file
from cardmart.llm.jobs import read_table
from cardmart.llm.lines import deduplicate_lines
from cardmart.llm.near_duplicates import drop_near_duplicates
from cardmart.llm.packing import pack_documents
from cardmart.llm.passages import deduplicate_passages
from cardmart.llm.toxicity import fit, score_documents
from cardmart.session import new_run_dir


def _measured(documents: DataFrame, columns: list[str]) -> DataFrame:
    """These columns, with n_chars as the text's length now."""
    return documents.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def without_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below their language's threshold, learned from the labels."""
    classifier = fit(documents, read_table(spark, data_dir, "labels"))
    # as one column, so that none of a document's own can be taken for the score's
    scored = score_documents(documents, classifier, F.struct(*documents.columns).alias("document"))
    return scored.where(~F.col("toxic")).select("document.*")


def without_repeated_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has but for a word."""
    return _measured(deduplicate_lines(documents), documents.columns)


def without_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(documents)


def without_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 50 bytes or more that an earlier one has."""
    return _measured(deduplicate_passages(documents), documents.columns)


def packed(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens as pieces of full training sequences."""
    return pack_documents(documents, tokenizer_file(None))


STAGES = [
    ("toxicity", without_toxic),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored in a new folder of the shared work folder."""
    folder, documents = new_run_dir(spark, "corpus_pipeline"), read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
