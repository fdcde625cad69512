"""Jobs over the tables of a corpus: each reads whole tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm import (
    bpe,
    centroids,
    decontamination,
    language,
    lexical_index,
    lexical_search,
    near_duplicates,
    quality,
    sharding,
    token_archive,
    token_counts,
    vector_search,
    warc,
)
from gapwatch.session import fresh_dir, small_side

#: The tokenizer of the jobs below, in the folder that the environment names.
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The jobs' tokenizer file; KeyError if TOKENIZER_DIR isn't set."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def archive_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as a compressed archive and read it back."""
    folder = fresh_dir(spark, "tokens")
    token_archive.write_archive(read(spark, tables_dir, "documents"), folder, tokenizer_path(), end_id=1)
    return token_archive.read_digests(spark, folder)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2,048."""
    docs = token_counts.with_token_counts(read(spark, tables_dir, "documents"), tokenizer_path())
    return docs.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def round_trip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and give digests of both."""
    docs = read(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), tokenizer_path()).alias("ids"))
    return docs.select("doc_id", "ids", bpe.decode(F.col("ids"), tokenizer_path()).alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of near equal bytes, and list what each shard holds."""
    docs, folder = read(spark, tables_dir, "documents"), fresh_dir(spark, "shards")
    slot_map = sharding.save_map(spark, sharding.slot_sizes(docs), 24, f"{folder}/map")
    return sharding.write_shards(docs, slot_map, f"{folder}/records").select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, give each record its own gzip member, and read them back."""
    folder = fresh_dir(spark, "pages")
    warc.export_pages(read(spark, tables_dir, "pages"), f"{folder}/streams")
    warc.normalize(spark, f"{folder}/streams", folder)
    page = lambda name: F.regexp_extract(name, "^<urn:page:(.*)>$", 1).try_cast("long")
    return warc.read_records(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the languages of four fifths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return language.with_language(docs).select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, among all others."""
    embedding = F.transform("embedding", lambda x: x.cast("double"))
    rows = read(spark, tables_dir, "embeddings").select("vec_id", embedding.alias("vector")).where(
        vector_search.is_complete(F.col("vector")))
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256)))
    return vector_search.nearest(whole, whole.where(F.col("vec_id") % 50 == 0), 5)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    found = decontamination.contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = lexical_index.write_index(read(spark, tables_dir, "documents"), fresh_dir(spark, "lexical-index"))
    return lexical_search.search(index, read(spark, tables_dir, "benchmark"), 20)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All complete embeddings of 64 components in 8 clusters, after 10 rounds."""
    rows = read(spark, tables_dir, "embeddings").where(centroids.is_usable(F.col("embedding"), 64))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return centroids.cluster(whole, k=8, rounds=10, seed="3")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs.where(~F.col("held_out")).join(small_side(labels, 1_000_000), "doc_id"))
    scored = docs.select("doc_id", "held_out", quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
