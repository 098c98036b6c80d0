"""The corpus pipeline from raw documents to packed sequences, on made-up documents."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture
def folder(spark, tmp_path):
    """Good and junk documents, copies, and a benchmark passage in one."""
    rng = random.Random(1)
    words = [f"word{i}" for i in range(400)]

    def text(chosen, n=120):
        return " ".join(rng.choices(chosen, k=n))

    rows = [(i, text(words)) for i in range(300)] + [(i, text(["zz", "qq", "buy", "$$$"])) for i in range(300, 360)]
    passage = text(words, 40)
    rows += [(400, rows[0][1]), (401, f"{text(words, 60)} {passage}"), (402, None), (403, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("src").alias("source"), F.length("text").alias("n_chars"))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(360) if i % 2], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_remove_what_they_should_and_keep_the_rest(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    left, docs = [], documents
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == documents.columns
        docs.write.parquet(f"{folder}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
        left.append({r.doc_id for r in docs.select("doc_id").distinct().collect()})
    good = set(range(300))
    assert good <= left[0] and not left[0] & set(range(300, 360))
    assert good <= left[2] and 400 not in left[2]
    assert good <= left[3] and 401 not in left[3]
    assert good <= left[4]
