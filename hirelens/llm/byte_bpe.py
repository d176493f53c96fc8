"""Byte-level BPE encoding and decoding, from a table of token ranks.

The rank table is turned into a tokenizers-library model: each byte stands for
one printable character, and the merge that makes a token joins the two parts
into which the lower ranks split it.  Decoding looks up the bytes of each id
and joins them, so a character that is split over several tokens is whole
again before the bytes are read as text.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.llm.buffers import binary_array, flatten, slices, spread
from hirelens.llm.encoder import ENCODED_BYTES, encoder_for

# Matches of this pattern are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 text and a number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def _split_by_lower_ranks(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    parts, limit = [token[i:i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], limit), i) for i in range(len(parts) - 1))
        if rank >= limit:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> str:
    """JSON text of a tokenizers-library tokenizer that encodes by these ranks."""
    shown = byte_characters()
    text = lambda token: "".join(shown[b] for b in token)
    merges = []
    for token in sorted(ranks, key=ranks.get):
        if len(token) > 1 and len(parts := _split_by_lower_ranks(token, ranks)) == 2:
            merges.append([text(parts[0]), text(parts[1])])
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]},
        "post_processor": None, "decoder": None,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False,
                  "ignore_merges": False, "vocab": {text(t): r for t, r in ranks.items()}, "merges": merges}})


def token_bytes(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens one after another, and the bounds of each id's bytes (gaps are empty)."""
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(t) for t in ranks]
    joined = b"".join(sorted(ranks, key=ranks.get))
    return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(lengths)])


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "ids",
                 offsets: bool = False) -> DataFrame:
    """Add the ids of each whole text as little-endian unsigned 32-bit integers.

    Null reads as the empty text, which has no ids.  With ``offsets``, a column
    ``<into>_at`` (array of int) gives the character in which each token
    starts; tokens within one split character share its position.  Other
    columns stay, except one already named ``into``, which is replaced.
    """
    ranks = read_ranks(ranks_path)
    spec, bounds = tokenizer_from_ranks(ranks), token_bytes(ranks)[1]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (into, f"{into}_at")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text).cast("string").alias("text"))
    schema = f"ids binary{', at array<int>' if offsets else ''}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(spec)
        for batch in batches:
            for first, stop in slices(batch.column("text"), ENCODED_BYTES):
                part = batch.slice(first, stop - first)
                made = encoder.encode(part.column("text"))
                columns = [part.column("row"), binary_array(made.ids, made.bounds)]
                if offsets:
                    data, _ = flatten(part.column("text"))
                    characters = np.cumsum((data & 0xC0) != 0x80) - 1
                    sizes = np.diff(bounds)[made.ids]
                    places = characters[np.cumsum(sizes) - sizes]
                    counts = np.diff(made.bounds)
                    origin = places[np.minimum(made.bounds[:-1], len(places) - 1)] if len(places) else counts
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(made.bounds.astype(np.int32)),
                        pa.array((places - np.repeat(origin, counts)).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, ["row", "ids", "at"][:len(columns)])

    made = rows.mapInArrow(encode, _row_schema(rows, schema))
    names = [(F.col("ids"), into)] + ([(F.col("at"), f"{into}_at")] if offsets else [])
    return made.select("row.*", *[c.alias(n) for c, n in names])


def _row_schema(rows: DataFrame, more: str):
    return T.StructType([rows.schema["row"], *T.StructType.fromDDL(more).fields])


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for; null ids read as none.

    ``decoded.cast("string")`` is the text.  Ids that the table lacks have no
    bytes.
    """
    joined, bounds = token_bytes(read_ranks(ranks_path))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col(ids), F.lit(b"")).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in slices(batch.column("ids")):
                part = batch.slice(first, stop - first)
                column = part.column("ids").cast(pa.large_binary())
                ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
                found = np.frombuffer(column.buffers()[2] or b"", "<u4", count=int(ends[-1] - ends[0]) // 4,
                                      offset=int(ends[0])) if ends[-1] > ends[0] else np.zeros(0, np.uint32)
                found = np.minimum(found, len(bounds) - 1)
                sizes = np.append(np.diff(bounds), 0)[found]
                text = joined[spread(bounds[found], sizes)]
                places = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), binary_array(text, places[(ends - ends[0]) // 4])], ["row", "decoded"])

    return rows.mapInArrow(decode, _row_schema(rows, "decoded binary")) \
        .select("row.*", F.col("decoded").alias(into))
