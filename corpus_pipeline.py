"""Prepares a text corpus for training: clean, de-duplicate, trim and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``docs`` has
the columns of ``documents``, and so has the result of every stage but the
last; the folder holds the other tables.  Rows with null or empty text and
repeated ids pass every stage, other columns stay whatever their names, and an
empty table gives an empty result.  ``run`` writes each stage's result
below the shared work folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.ngram_join import near_duplicates
from hirelens.llm.packing import pack_documents
from hirelens.llm.passages import remove_passages, repeated_passages
from hirelens.llm.columns import unused_name
from hirelens.session import limit_text_batches, stage
from hirelens.llm.toxicity import learn_weights, score_toxicity

TOXIC_SCORE = 0.7


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity, learned from the labels, is below TOXIC_SCORE."""
    limit_text_batches(spark)
    weights = learn_weights(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    score = unused_name(docs, "toxicity score")
    return score_toxicity(docs, weights, into=score).where(F.col(score) < TOXIC_SCORE).select(*_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id; repeated rows stay once."""
    limit_text_batches(spark)
    # An id may stand for several texts, of which only the near copies go.
    key = unused_name(docs, "row key")
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    others = near_duplicates(keyed, key=key).where(F.col(key) != F.col("class_id")).select(key).distinct()
    return keyed.join(others, key, "left_anti").dropDuplicates(["doc_id", "text"]).select(*_columns(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds too; n_chars follows the text."""
    limit_text_batches(spark)
    cut = remove_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2,048 ids for training."""
    limit_text_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), f"pipeline_{name.replace(' ', '_')}")
    return docs
