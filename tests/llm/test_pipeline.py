"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from proxylog.sources.storage import scratch_path
from proxylog.sources.tables import read_table


def test_documents_go_through_every_stage(spark, sf001):
    # The labelled documents, and rows made up for the test: nulls, a repeated row, a copy and a near copy.
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    good = docs.join(labels.filter("quality = 1 AND toxic = 0"), "doc_id", "left_semi").filter("n_chars > 2000").orderBy("doc_id").first()
    near = f"{good.text} One more sentence at the end."
    rows = [(None, good.text), (10**9, good.text), (10**9 + 1, near), (10**9 + 1, near), (10**9 + 2, None), (10**9 + 3, "")]
    extra = spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], docs.schema)
    folder = scratch_path(spark, "corpus")
    docs.unionByName(extra).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = [r.doc_id for r in pieces if r.piece == 0]
    assert len(kept) == len(set(kept)) and 0 < len(kept) < docs.count()
    assert sum(i in (None, good.doc_id) or i >= 10**9 and i < 10**9 + 2 for i in kept) == 1
    toxic = {r.doc_id for r in labels.filter("toxic = 1").collect()}
    assert len(toxic & set(kept)) <= 0.2 * len(toxic)


@pytest.mark.parametrize("name", ["toxicity", "quality", "near duplicates", "packing"])
def test_stages_hand_texts_to_python_in_small_batches(spark, sf0001, name):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.unset(setting)
    try:
        dict(corpus_pipeline.STAGES)[name](spark, read_table(spark, sf0001, "documents"), sf0001)
        texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))
        rows = F.arrow_udf(lambda text: pa.array([len(text)] * len(text)), "long")
        assert texts.select(rows("text").alias("n")).agg(F.max("n")).first()[0] * 4000 <= corpus_pipeline.BATCH_BYTES
    finally:
        spark.conf.set(setting, before)
