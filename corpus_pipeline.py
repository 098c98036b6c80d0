"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir): the documents that the stage before it
kept, and the folder with the labels and benchmark tables. All but the last
return documents with the same columns. :func:`run` writes each stage's result
as a Parquet table and reads it again for the next one, so a stage that fails
can be run again alone, and no stage depends on a lost executor's memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontamination, line_dedup, near_dedup, packing, quality
from tributary.llm.tables import read_table
from tributary.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling draws; junk goes."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without runs of lines that stood earlier; a document left with nothing of its own goes."""
    thinned = line_dedup.without_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        thinned = thinned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return thinned.where(F.coalesce(~emptied, F.lit(True))).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and all others that have none."""
    return near_dedup.one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than one word in twenty."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
