"""A token file with random access: directly addressable codes.

Ids are split into chunks of eight bits.  Level 0 holds the lowest chunk of
every id; a bitmap beside it tells which ids go on, and level 1 holds the next
chunk of just those, and so on.  A directory with the number of set bits
before every 512th bit makes rank queries cheap, so any id is found by
following its chunks from level to level; no block is decoded.

A store is a Parquet folder of segments.  A segment holds the codes of whole
documents, in ascending key order, with their keys and lengths; ``part`` and
``first_token`` order the segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.buffers import binary_array, slices
from hirelens.llm.encoder import ENCODED_BYTES, encoder_for, read_tokenizer

RANK_BITS = 512
SEGMENT_TOKENS = 1 << 20
LEVEL_TYPE = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))
LEVEL_DDL = "array<struct<chunks: binary, more: binary, ranks: binary>>"


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Chunk levels of unsigned ids, lowest chunk first."""
    levels, ids = [], ids.astype(np.uint32)
    while len(ids) or not levels:
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) \
            if len(more) else np.zeros(0, np.uint32)
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes()})
        ids = ids[more] >> 8
        if not len(ids):
            break
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    higher = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(ids), bitorder="little").view(bool)
        ids[more] |= higher << np.uint32(8)
        higher = ids
    return higher


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one place, read from its own chunks and the rank directories only."""
    value = 0
    for shift, level in enumerate(levels):
        value |= level["chunks"][place] << 8 * shift
        bits = level["more"]
        if not bits[place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BITS
        before = bits[block * RANK_BITS // 8:place >> 3]
        rank = int.from_bytes(before, "little").bit_count() + (bits[place >> 3] & (1 << (place & 7)) - 1).bit_count()
        place = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + rank
    return value


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, add ``end_id``, and store the ids in ascending key order.

    Null and empty texts have the end id only.  Null keys come first; rows
    with equal keys are kept apart, ordered by their text.  Rows are spread by
    key and text, so one key that holds many rows still fills several
    partitions.  An empty table gives an empty store.
    """
    spec = read_tokenizer(tokenizer_path)
    order = [F.col("key"), F.xxhash64("text")]
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")) \
        .repartitionByRange(*order).sortWithinPartitions(*order)
    fields = pa.schema([("part", pa.int64()), ("first_token", pa.int64()), ("tokens", pa.int64()),
                        ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("levels", LEVEL_TYPE)])

    def segment(part: int, before: int, keys: list, lengths: list, ids: list) -> pa.RecordBatch:
        stream = np.concatenate(ids)
        return pa.RecordBatch.from_pylist([{
            "part": part, "first_token": before, "tokens": len(stream),
            "keys": [k for some in keys for k in some.to_pylist()],
            "lengths": np.concatenate(lengths).tolist(), "levels": encode_levels(stream)}], schema=fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before, waiting = encoder_for(spec), TaskContext.get().partitionId(), 0, 0
        keys, lengths, ids = [], [], []
        for batch in batches:
            for first, stop in slices(batch.column("text"), ENCODED_BYTES):
                made = encoder.encode(batch.column("text").slice(first, stop - first), end_id)
                keys.append(batch.column("key").slice(first, stop - first))
                lengths.append(np.diff(made.bounds))
                ids.append(made.ids)
                waiting += len(made.ids)
                if waiting >= SEGMENT_TOKENS:
                    yield segment(part, before, keys, lengths, ids)
                    before, waiting = before + waiting, 0
                    keys, lengths, ids = [], [], []
        if waiting:
            yield segment(part, before, keys, lengths, ids)

    rows.mapInArrow(encode, "part bigint, first_token bigint, tokens bigint, keys array<bigint>, "
                            f"lengths array<bigint>, levels {LEVEL_DDL}") \
        .write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents of a store: key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    The running total over parts is taken from one row per part; within a part
    it is stored.
    """
    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    # One row per write task, so this table is small whatever the store holds.
    bases = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("base"))
    segments = stored.join(F.broadcast(bases), "part") \
        .select((F.col("base") + F.col("first_token")).alias("first"), "keys", "lengths", "levels")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first = batch.column("first")[row].as_py()
                lengths = batch.column("lengths")[row].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                ids = decode_levels(batch.column("levels")[row].as_py())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[row].values, pa.array(first + bounds[:-1]), pa.array(lengths),
                     binary_array(ids, bounds)], ["key", "start", "n_tokens", "ids"])

    return segments.mapInArrow(decode, "key bigint, start bigint, n_tokens bigint, ids binary") \
        .withColumnRenamed("key", key)
