"""One function of (spark, folder) for each operator, over the folder's whole tables.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<table>.parquet``.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.byte_bpe import decode_ids, encode_texts
from hirelens.llm.exact_topk import exact_top_k
from hirelens.llm.html_text import extract_main_text
from hirelens.llm.learned_partitions import nearest_by_parts
from hirelens.llm.licenses import find_licenses
from hirelens.llm.ngram_join import near_duplicates
from hirelens.llm.packing import pack_documents
from hirelens.llm.passages import repeated_passages
from hirelens.llm.token_store import read_token_store, write_token_store
from hirelens.llm.toxicity import learn_weights, score_toxicity
from hirelens.llm.whitening import whiten
from hirelens.session import new_work_dir

TOXIC_SCORE = 0.7  # documents from this score on count as toxic


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to a token store in id order and read back, with a checksum of their ids."""
    path = f"{new_work_dir(spark, 'token_store')}/tokens"
    write_token_store(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_token_store(spark, path) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document and the bytes they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, through learned partitions."""
    return nearest_by_parts(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, count=20)


def exact_vector_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best integer inner products of every fiftieth vector, exactly."""
    return exact_top_k(_table(spark, folder, "embeddings"), F.col("id") % 50 == 0, count=5, scale=256)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(_table(spark, folder, "pages")) \
        .select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and templates found in each document."""
    return find_licenses(_table(spark, folder, "documents"))


def is_held_out(key: str = "doc_id"):
    """Documents whose labels are never learned from: a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the labels of the held-out third."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~is_held_out())
    scored = score_toxicity(docs.select("doc_id", "text"), learn_weights(docs, labels), into="score")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of partners of each document."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_text_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that stand in several of them."""
    return repeated_passages(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's whitened coordinates on the eight strongest components."""
    return whiten(_table(spark, folder, "embeddings"), components=8, scale=1024, shift=100000)
