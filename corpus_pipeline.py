"""From raw documents to token ids: identify, de-duplicate, decontaminate and encode.

Each stage is a function of (spark, docs, tables_dir).  It works on all documents that the
stage before it kept, and its result is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm import bpe, decontamination, language, near_duplicates
from gapwatch.llm.queries import read, tokenizer_path
from gapwatch.session import fresh_dir, small_side


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id isn't in ``dropped``, which is sent to all tasks while it is small."""
    return docs.join(small_side(dropped.select("doc_id"), 2_000_000), "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are in a language: those with no letters, or no text, go."""
    return language.with_language(docs).where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is copied from benchmark items."""
    found = decontamination.contamination(docs, read(spark, tables_dir, "benchmark"))
    return _without(docs, found.where(decontamination.is_contaminated(F.col("n_words"), F.col("n_hit"))))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every document."""
    encoded = docs.withColumn("token_ids", bpe.encode(F.col("text"), tokenizer_path()))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("encode_documents", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
