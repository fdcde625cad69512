"""The corpus pipeline: each stage keeps what it should, and its decisions take effect."""

from __future__ import annotations

from gapwatch.llm.queries import read


def test_pipeline_stages(spark, tables_dir):
    import corpus_pipeline

    docs = read(spark, tables_dir, "documents")
    extra = spark.createDataFrame([(10**9, None), (10**9 + 1, "123 456")], "doc_id long, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, tables_dir).checkpoint()
        assert docs.columns[:len(columns)] == columns
        counts.append(docs.count())
    assert counts[1] == counts[0] - 2
    assert counts[1] > counts[2] > counts[3] == counts[4] > counts[0] / 2
    assert docs.where("n_tokens <> size(token_ids)").count() == 0
