"""Arrow text columns as flat byte arrays, and words found in them with numpy.

A batch of texts is one byte array plus the offset at which each text starts,
so words, hashes and cuts are found for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20  # texts are worked on in groups of about this size

_CODES = np.arange(256)
# Word characters: ASCII digits and letters, and every non-ASCII character.
WORD_BYTE = ((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 65) & (_CODES <= 90)) \
    | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
LOWER_ASCII = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)

_KEPT_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """(first, stop) row ranges whose texts hold about ``limit`` bytes; a text is never split."""
    sizes = np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(float))
    group = (np.cumsum(sizes) // limit).astype(np.int64)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    yield from zip(starts.tolist(), [*starts[1:].tolist(), len(texts)])


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each (one more than texts); null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values[bounds[i]:bounds[i + 1]]`` as one binary value per i, without copying."""
    width = values.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * width).astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of every (start, length) range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, eight bytes at a step; never 0."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64)
    active, at, left = slice(None), starts, lengths
    while len(at):
        step = eight[at] & _KEPT_BYTES[np.minimum(left, 8)]
        hashes[active] = mix(hashes[active] * np.uint64(0x9E3779B97F4A7C15) ^ step)
        more = np.flatnonzero(left > 8)
        active = more if isinstance(active, slice) else active[more]
        at, left = at[more] + 8, left[more] - 8
    return np.maximum(hashes, np.uint64(1))


@dataclass
class Words:
    """Words of a batch: byte range and 64-bit hash of each, and where each text's words start."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # texts + 1 word indexes


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of word characters within each text; ASCII capitals hash as small letters."""
    inside = WORD_BYTE[data]
    head, tail = inside.copy(), inside.copy()
    if len(data):
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        head[1:] &= ~inside[:-1] | begins[1:-1]
        tail[:-1] &= ~inside[1:] | begins[1:-1]
    starts, ends = np.flatnonzero(head), np.flatnonzero(tail) + 1
    hashes = range_hashes(LOWER_ASCII[data], starts, ends - starts)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; position i covers words i to i + size - 1."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    factor = np.uint64(0xD6E8FEB86659FD93)
    for step in range(size):
        total = total * factor + words[step:step + count]
    return mix(total)
