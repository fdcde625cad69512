"""Benchmark passages in documents, found by winnowing.

The rarest way to compare texts is word by word.  Instead, every run of ``k`` words gets a
hash, and of each ``w`` neighbouring hashes only the smallest is kept.  Two texts that share
``k + w - 1`` words in a row share such a window and so keep the same hash.  Documents and
benchmark items that share one are then compared word by word around it.  Items too short for
that are looked up whole, by their number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.session import fresh_dir, small_side

#: Words in a row that count as copied; a shorter item counts if all of it is there.
WINDOW = 13
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters in lower case, digits and all beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN), "")


def _widen(rows: DataFrame, column: str, width: int, join) -> DataFrame:
    """Replace each value of an array by that of ``width`` neighbours, doubling the reach each time."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        left = F.greatest(F.size(column) - step, F.lit(0))
        rows = rows.withColumn(column, F.zip_with(F.slice(column, 1, left), F.slice(column, step + 1, left), join))
        reach += step
    return rows


def with_hashes(rows: DataFrame, length: int) -> DataFrame:
    """Add ``hashes`` of all runs of k words in ``words``, for shared passages of ``length`` words."""
    hashed = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    return _widen(hashed, "hashes", length // 2 + 1, lambda a, b: F.xxhash64(a, b))


def with_fingerprints(rows: DataFrame, length: int) -> DataFrame:
    """Add ``kept``: the smallest of each w neighbouring hashes, where k + w - 1 = ``length``."""
    kept = with_hashes(rows, length).withColumn("kept", F.col("hashes"))
    return _widen(kept, "kept", length - length // 2, lambda a, b: F.least(a, b)).withColumn("kept", F.array_distinct("kept"))


def whole_runs(rows: DataFrame, length: int) -> DataFrame:
    """Add ``runs``: every run of ``length`` words as one text, the same for the same words only."""
    return _widen(rows.withColumn("runs", F.col("words")), "runs", length, lambda a, b: F.concat_ws(" ", a, b))


def copied_runs(words: Column, start: Column, item_words: Column, least: Column) -> Column:
    """Spans (first word, word after the last) in which a document equals an item laid at ``start``."""
    skipped = F.greatest(-start, F.lit(0))
    size = F.greatest(F.least(F.size(item_words) - skipped, F.size(words) - start - skipped), F.lit(0))
    equal = F.zip_with(F.slice(words, start + skipped + 1, size), F.slice(item_words, skipped + 1, size),
                       lambda a, b: F.when(a == b, "1").otherwise("0"))
    none = F.lit(None).cast("array<struct<first:int,end:int>>")
    begin = F.struct((start + skipped).cast("int").alias("at"), F.coalesce(none, F.array().cast("array<struct<first:int,end:int>>")).alias("spans"))

    def take(state: Column, run: Column) -> Column:
        end = state["at"] + F.length(run)
        span = F.array(F.struct(state["at"].alias("first"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(F.length(run) >= least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(F.split(F.array_join(equal, ""), "0"), begin, take, lambda state: state["spans"])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id") -> DataFrame:
    """How much of each document stands in benchmark items.

    A document's word is hit if it lies in ``window`` words in a row that an item has too,
    or in a copy of a whole shorter item.  Returns for every document its id, ``n_words``,
    ``n_hit`` and ``items``, the sorted ids of items with such passages.  Null and empty
    texts have no words, and items without words match nothing.  Ids must be unique.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = (items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"), words_of(F.col(text)).alias("words"))
             .where(F.size("words") > 0).withColumn("item", F.xxhash64("item_id", "words")))
    # Each length below the window is looked up by itself, so a short item adds no work for longer ones.
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect())
    split = docs.withColumn("words", words_of(F.col("text"))).drop("text")
    counted = split.select("doc_id", F.size("words").cast("long").alias("n_words"), "words")
    empty = F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")
    if not lengths:
        return counted.select("doc_id", "n_words", *empty)

    folder = fresh_dir(spark, "passages")
    prints = {}
    for length in lengths:
        if length < window:
            prints[length] = whole_runs(items.where(F.size("words") == length), length).select("item_id", F.explode("runs").alias("hash"))
            continue
        kept = with_fingerprints(items.where(F.size("words") >= window), length).select(
            "item", F.posexplode("hashes").alias("at", "hash"), "kept").where(F.array_contains("kept", F.col("hash")))
        kept.select("item", "at", "hash").write.parquet(f"{folder}/items-{length}")
        prints[length] = spark.read.parquet(f"{folder}/items-{length}")

    # First pass, over all documents: which of them share a fingerprint with any item.
    found = counted
    for length in lengths:
        if length < window:
            found = whole_runs(found, length).withColumn(f"kept_{length}", F.transform(F.array_distinct("runs"), lambda r: F.xxhash64(r))).drop("runs")
        else:
            found = with_fingerprints(found, length).withColumn(f"kept_{length}", F.col("kept")).drop("kept", "hashes")
    tagged = lambda n: F.transform(f"kept_{n}", lambda h: F.struct(F.lit(n).alias("length"), h.alias("hash")))
    known = None
    for length in lengths:
        key = F.xxhash64("hash").alias("hash") if length < window else F.col("hash")
        own = prints[length].select(F.lit(length).alias("length"), key).distinct().withColumn("shared", F.lit(1))
        known = own if known is None else known.unionByName(own)
    rows = found.select("doc_id", "n_words", F.explode_outer(F.concat(*map(tagged, lengths))).alias("own"))
    (rows.select("doc_id", "n_words", "own.length", "own.hash").join(small_side(known), ["length", "hash"], "left")
     .groupBy("doc_id", "n_words").agg(F.max("shared").alias("shared")).write.parquet(f"{folder}/documents"))
    all_docs = spark.read.parquet(f"{folder}/documents")

    # Second pass, over those documents alone: where items lie in them, and what is equal there.
    likely = split.join(small_side(all_docs.where("shared = 1").select("doc_id")), "doc_id", "left_semi")
    likely.write.parquet(f"{folder}/likely")
    likely = spark.read.parquet(f"{folder}/likely")
    spans = None
    for length in lengths:
        if length < window:  # equal runs are whole copies, so nothing is left to compare
            own = (whole_runs(likely, length).select("doc_id", F.posexplode("runs").alias("place", "hash"))
                   .join(small_side(prints[length]), "hash")
                   .select("doc_id", "item_id", F.struct(F.col("place").alias("first"), (F.col("place") + length).alias("end")).alias("span")))
        else:
            laid = (with_hashes(likely, length).select("doc_id", F.posexplode("hashes").alias("place", "hash"))
                    .join(small_side(prints[length]), "hash").select("doc_id", "item", (F.col("place") - F.col("at")).alias("start")))
            starts = laid.distinct().join(small_side(items.select("item", "item_id", F.col("words").alias("item_words"))), "item")
            runs = copied_runs(F.col("words"), F.col("start"), F.col("item_words"), F.lit(window))
            own = starts.join(likely, "doc_id").select("doc_id", "item_id", F.explode(runs).alias("span"))
        spans = own if spans is None else spans.union(own)
    hit = spans.select("doc_id", "item_id", F.explode(F.sequence(F.col("span.first"), F.col("span.end") - 1)).alias("place"))
    by_doc = hit.groupBy("doc_id").agg(F.count_distinct("place").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    return all_docs.join(by_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether a twentieth or more of a document's words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
