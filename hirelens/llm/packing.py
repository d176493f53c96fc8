"""Packing documents into training sequences by order-preserving dynamic programming.

The token stream of each input partition is cut into windows of at most
``length`` tokens.  A cut costs nothing between documents, little between
sentences, more between words and most inside a word; a window also costs the
padding it needs.  Costs are in tokens, so padding and broken sentences are
weighed against each other.  With ``f(j)`` the least cost of the stream up to
token j,

    f(j) = cut(j) + length - j + min(f(i) + i)   over windows i..j,

where only windows of half to full length are tried.  The minimum slides along
the stream: its monotone queue is held as two runs, the suffix minima of an
older block and the prefix minima of a newer one, so half a window of
positions is done with a few array operations.

A sequence whose length is a power of two needs no padding, so the rest of a
stream may end in such sequences instead of one padded sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.buffers import binary_array, slices
from hirelens.llm.encoder import ENCODED_BYTES, encoder_for, read_tokenizer

SENTENCE_CUT, WORD_CUT, INNER_CUT = 3, 24, 48
STREAM_TOKENS = 1 << 18  # tokens whose windows are chosen together
_FAR = np.int64(1) << 40


def _tail_costs(length: int) -> np.ndarray:
    """Cost of the last r tokens, r = 0..length: padded once, or in powers of two."""
    sizes = np.arange(length + 1)
    ones = np.array([int(r).bit_count() for r in sizes])
    return np.where(sizes == 0, 0, np.minimum(length - sizes, (ones - 1) * WORD_CUT))


def choose_cuts(cut_cost: np.ndarray, length: int, last: bool) -> np.ndarray:
    """Window starts (and the final end) for a stream with ``cut_cost[j]`` for a cut before token j.

    ``length`` is a power of two.  Unless it is the ``last`` part of a
    stream, the windows stop up to one window early, so that the rest joins
    the next part.
    """
    total, half = len(cut_cost), length // 2
    blocks = total // half + 1
    cost = np.full((blocks + 2, half), _FAR, np.int64)  # two empty blocks lead
    flat = cost.reshape(-1)
    place = np.arange(blocks * half).reshape(blocks, half)
    keyed = np.full_like(cost, _FAR)
    padded = np.zeros(blocks * half, np.int64)
    padded[:total] = cut_cost
    padded = padded.reshape(blocks, half)
    flat[2 * half] = 0
    keyed[2, 0] = 0
    for block in range(blocks):
        if block:
            older = np.minimum.accumulate(keyed[block][::-1])[::-1]
            newer = np.minimum.accumulate(keyed[block + 1])
            best = older.copy()
            best[1:] = np.minimum(best[1:], newer[:-1])
            # A window of exactly half the length is a power of two: no padding.
            cost[block + 2] = padded[block] + np.minimum(best + length - place[block], cost[block + 1])
            keyed[block + 2] = cost[block + 2] + place[block]
    cost = flat[2 * half:2 * half + total + 1]
    from_here = max(0, total - length)
    ends = np.arange(from_here, min(total, len(cost) - 1) + 1)
    end = int(ends[np.argmin(cost[ends] + _tail_costs(length)[total - ends])])
    cuts = [end]
    while cuts[-1] > 0:
        at = cuts[-1]
        low, high = max(0, at - length), at - half
        tried = cost[low:high + 1] + length - at + np.arange(low, high + 1)
        tried[-1] = cost[high]
        cuts.append(low + int(np.argmin(tried)))
    cuts.reverse()
    if last:
        rest = total - end
        if rest and _tail_costs(length)[rest] < length - rest:
            for bit in range(rest.bit_length() - 1, -1, -1):
                if rest >> bit & 1:
                    cuts.append(cuts[-1] + (1 << bit))
        elif rest:
            cuts.append(total)
    return np.array(cuts, np.int64)


def _cut_costs(encoded) -> np.ndarray:
    costs = np.full(len(encoded.ids), INNER_CUT, np.int64)
    pieces = encoded.pieces
    inside = pieces < len(costs)
    # Several pieces can start at one id when some have no ids; the cheapest cut counts.
    np.minimum.at(costs, pieces[inside],
                  np.where(encoded.after_sentence[inside], SENTENCE_CUT, WORD_CUT))
    costs[encoded.bounds[:-1]] = 0
    return costs


class _Stream:
    """Tokens of one partition waiting for their windows."""

    def __init__(self, length: int, first_sequence: int, schema: pa.Schema):
        self.length, self.sequence, self.schema = length, first_sequence, schema
        self.ids: list[np.ndarray] = []
        self.costs: list[np.ndarray] = []
        self.docs: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: pa.Array, encoded) -> None:
        sizes = np.diff(encoded.bounds)
        self.ids.append(encoded.ids)
        self.costs.append(_cut_costs(encoded))
        self.docs.append((keys, sizes, np.zeros(len(sizes), np.int64), sizes))
        self.waiting += len(encoded.ids)

    def flush(self, last: bool) -> pa.RecordBatch:
        """Pieces of all windows that are settled; the rest of the tokens wait on."""
        ids, costs = np.concatenate(self.ids), np.concatenate(self.costs)
        keys = pa.concat_arrays([d[0] for d in self.docs])
        here, before, whole = (np.concatenate([d[n] for d in self.docs]) for n in (1, 2, 3))
        starts = np.cumsum(here) - here
        cuts = choose_cuts(costs, self.length, last)
        done = int(cuts[-1])
        bounds = np.union1d(cuts, starts[starts < done])
        at = bounds[:-1]
        doc = np.searchsorted(starts, at, "right") - 1
        window = np.searchsorted(cuts, at, "right") - 1
        batch = pa.RecordBatch.from_arrays([
            keys.take(pa.array(doc)), pa.array(at - starts[doc] + before[doc]), pa.array(np.diff(bounds)),
            binary_array(ids[:done], bounds), pa.array(whole[doc]),
            pa.array(self.sequence + window), pa.array(at - cuts[window])], schema=self.schema)
        self.sequence += len(cuts) - 1
        left = np.flatnonzero(starts + here > done)
        gone = np.maximum(0, done - starts[left])
        self.ids, self.costs = [ids[done:]], [costs[done:]]
        self.docs = [(keys.take(pa.array(left)), here[left] - gone, before[left] + gone, whole[left])]
        self.waiting = len(ids) - done
        return batch


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents, in stored order, into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: the ``key`` column, ``start``
    (ids of the document before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` within
    the sequence.  Every id, including ``end_id`` after each document, lies in
    exactly one piece.  Null and empty texts have the end id only; keys may be
    null or repeat, and each row is packed on its own; other columns are not
    read.  An empty table gives no rows.  ``length`` must be a power of two.

    Each input partition is packed as it is read: nothing is shuffled.
    """
    if length < 4 or length & (length - 1):
        raise ValueError("length must be a power of two, 4 at least")
    spec = read_tokenizer(tokenizer_path)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, start bigint, length bigint, ids binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream = encoder_for(spec), None
        for batch in batches:
            if stream is None:
                fields = [pa.field("key", batch.schema.field("key").type)] + [
                    pa.field(n, pa.binary() if n == "ids" else pa.int64())
                    for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")]
                stream = _Stream(length, TaskContext.get().partitionId() << 40, pa.schema(fields))
            for first, stop in slices(batch.column("text"), ENCODED_BYTES):
                part = batch.slice(first, stop - first)
                stream.add(part.column("key"), encoder.encode(part.column("text"), end_id))
                if stream.waiting >= STREAM_TOKENS:
                    yield stream.flush(last=False)
        if stream is not None and stream.waiting:
            yield stream.flush(last=True)

    return rows.mapInArrow(pack, schema).withColumnRenamed("key", key)
