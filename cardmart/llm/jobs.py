"""Jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a data folder.

Each takes (spark, data_dir) and returns a DataFrame. Tokenizer files are read from the folder
that TOKENIZER_DIR names, which every Python process of the cluster must see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.bytepair import round_trip_digests, tokenizer_file
from cardmart.llm.fingerprints import compare_with_edits
from cardmart.llm.lines import deduplicate_lines
from cardmart.llm.mixing import score_documents as likelihoods
from cardmart.llm.near_duplicates import near_duplicate_classes
from cardmart.llm.neighbours import sampled_queries_nearest
from cardmart.llm.packing import pack_documents
from cardmart.llm.passages import repeated_passage_digests
from cardmart.llm.quality import judge_quality
from cardmart.llm.tokencounts import count_tokens
from cardmart.llm.toxicity import fit, score_documents

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str = "doc_id") -> Column:
    """One of FOLDS parts of the documents, by the CRC-32 of the id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a mixing language model finds every document, learned from four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    scored = likelihoods(documents.withColumn("learn", F.coalesce(fold() != 1, F.lit(True))))
    return scored.withColumn("learn", ~F.col("learn")).withColumnRenamed("learn", "held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside one fifth of them."""
    documents, labels = (read_table(spark, data_dir, n) for n in ("documents", "labels"))
    held_out = F.coalesce(fold() == 0, F.lit(False))
    # held-out labels go first, as they would otherwise fill places in the sample
    classifier = fit(documents.where(~held_out), labels.where(~held_out))
    scored = score_documents(documents, classifier, "doc_id", held_out.alias("held_out"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to an edited copy's and to another document's."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has but for a word."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).select("doc_id", "lines", "removed_lines", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps without passages of 50 bytes or more that an earlier one has."""
    return repeated_passage_digests(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of full training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(None))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return sampled_queries_nearest(read_table(spark, data_dir, "embeddings"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file(None))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """How many bytes and tokens every document has, and which are longer than ``limit`` tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(None), limit)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of those labelled good, and whether it passes for its language."""
    documents, labels = (read_table(spark, data_dir, n) for n in ("documents", "labels"))
    return judge_quality(documents, labels.where("quality = 1"))
