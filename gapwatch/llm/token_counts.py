"""Token counts of texts, without building the tokens' ids in Spark."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.pieces import library_table


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text (null: none), as the tokenizers library counts them.

    Texts reach Python in Arrow batches.  There they are encoded in batches of equal size
    in bytes, not rows: short texts are joined, long ones are cut at a space or line
    end, where this kind of tokenizer never joins anything.  Only lengths come back.
    """

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(library_table(tokenizer_path).lengths([t or "" for t in texts.to_pylist()]))

    return lengths(text)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns of these names are replaced; all others stay.  Null and empty texts have 0
    bytes and tokens.
    """
    counted = docs.withColumn("n_tokens", token_count(F.col(text), tokenizer_path))
    return counted.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "over_limit": F.col("n_tokens") > limit,
    })
