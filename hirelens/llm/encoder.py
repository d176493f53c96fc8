"""Tokenizing many texts with the tokenizers library, each distinct word once.

BPE never merges across the cuts made here, so the ids of a text are the ids
of its pieces one after another.  A text is cut

* before a single space that is followed by a visible character,
* around a line break between two visible characters, and
* between a letter and ASCII punctuation other than an apostrophe.

Natural text repeats its words, so a process remembers the ids of the pieces
it has met, by their 64-bit hash, and asks the library only for new ones.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hirelens.llm.buffers import LOWER_ASCII, flatten, range_hashes, spread

REMEMBERED = 1 << 19  # pieces a process keeps; it starts afresh beyond that
ENCODED_BYTES = 512 << 10  # text to encode at a time; an id takes many times the room of its text on the way
_JOINED = 500

_CODES = np.arange(256)
_ASCII_VISIBLE = (_CODES > 32) & (_CODES < 127)
# Lead bytes of non-ASCII white space (and of much else) do not count as surely visible.
_VISIBLE = _ASCII_VISIBLE | ((_CODES >= 0xC3) & ~np.isin(_CODES, [0xE1, 0xE2, 0xE3]))
_LETTER = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122) & (_CODES < 128)
_PUNCTUATION = _ASCII_VISIBLE & ~_LETTER & ~((_CODES >= 48) & (_CODES <= 57)) & (_CODES != 39)
_SENTENCE_END = np.isin(_CODES, list(b".!?\n"))


@dataclass
class Encoded:
    """Ids of a batch of texts, with the places a cut may use."""

    ids: np.ndarray  # uint32, all texts one after another
    bounds: np.ndarray  # texts + 1 positions in ids
    pieces: np.ndarray  # position in ids at which each piece starts
    after_sentence: np.ndarray  # whether the piece before it ends a sentence


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces start, text starts included."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        here, after = data[:-1], data[1:]
        cut[:-2] |= (here == 32) & _VISIBLE[after]
        lines = np.flatnonzero((data[1:-1] == 10) & _ASCII_VISIBLE[data[:-2]] & _VISIBLE[data[2:]]) + 1
        cut[lines] = cut[lines + 1] = True
        letter = _LETTER[here]
        # Two-byte letters from À to ÿ, without the two signs among them.
        letter[1:] |= (data[:-2] == 0xC3) & (here[1:] != 0x97) & (here[1:] != 0xB7)
        cut[1:-1] |= letter & _PUNCTUATION[after]
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut[:-1])


class HashIndex:
    """Row number of each known hash: open addressing in numpy arrays, for many hashes at once."""

    def __init__(self, most: int):
        self._keys = np.zeros(2 * most, np.uint64)
        self._rows = np.zeros(2 * most, np.int32)
        self._mask = np.uint64(2 * most - 1)
        self.count = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of the hashes, -1 for unknown ones."""
        rows = np.full(len(hashes), -1, np.int64)
        left, place = np.arange(len(hashes)), (hashes & self._mask).astype(np.int64)
        while len(left):
            keys = self._keys[place]
            hit = keys == hashes[left]
            rows[left[hit]] = self._rows[place[hit]]
            on = ~hit & (keys != 0)
            left, place = left[on], (place[on] + 1) & int(self._mask)
        return rows

    def add(self, hashes: np.ndarray) -> None:
        """Give distinct new hashes the next rows, in order."""
        left, place = np.arange(len(hashes)), (hashes & self._mask).astype(np.int64)
        while len(left):
            free = self._keys[place] == 0
            self._keys[place[free]] = hashes[left[free]]
            won = free & (self._keys[place] == hashes[left])
            self._rows[place[won]] = self.count + left[won]
            left, place = left[~won], (place[~won] + 1) & int(self._mask)
        self.count += len(hashes)


class PieceEncoder:
    """Encodes Arrow batches with one tokenizer, given as its JSON text."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._lower = '"Lowercase"' in spec
        self._forget()

    def _forget(self) -> None:
        self._index = HashIndex(REMEMBERED)
        self._ids = np.zeros(1 << 20, np.uint32)
        self._ends = np.zeros(1, np.int64)  # row r has the ids from _ends[r] to _ends[r + 1]

    def _ids_of(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and how many each has."""
        spaced = np.array([p[0] == " " and p[1:].isalpha() for p in pieces], bool)
        lengths = np.zeros(len(pieces), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        # Words after a space go to the library many at a time: each is one unit of its result.
        words, single = np.flatnonzero(spaced), [np.flatnonzero(~spaced)]
        groups = [words[i:i + _JOINED] for i in range(0, len(words), _JOINED)]
        for group, made in zip(groups, self._tokenizer.encode_batch(
                ["".join([pieces[i] for i in g]) for g in groups], add_special_tokens=False)):
            counts = np.bincount(np.array(made.word_ids, np.int64)) if made.ids else np.zeros(0)
            if len(counts) == len(group) and counts.all():
                lengths[group] = counts
                parts.append((group, np.array(made.ids, np.uint32)))
            else:
                single.append(group)
        rest = np.concatenate(single)
        made = self._tokenizer.encode_batch([pieces[i] for i in rest], add_special_tokens=False)
        lengths[rest] = [len(m.ids) for m in made]
        parts.append((rest, np.array([i for m in made for i in m.ids], np.uint32)))
        starts = np.cumsum(lengths) - lengths
        ids = np.zeros(int(lengths.sum()), np.uint32)
        for rows, found in parts:
            ids[spread(starts[rows], lengths[rows])] = found
        return ids, lengths

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        ids, lengths = self._ids_of(pieces)
        used = int(self._ends[-1])
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[used:used + len(ids)] = ids
        self._ends = np.concatenate([self._ends, used + np.cumsum(lengths)])
        self._index.add(hashes)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Encoded:
        """Ids of each text (null: empty), with ``end_id`` after each when given."""
        data, offsets = flatten(texts)
        if self._lower:
            data = LOWER_ASCII[data]
        starts = piece_starts(data, offsets)
        stops = np.append(starts[1:], len(data))[:len(starts)]
        hashes = range_hashes(data, starts, stops - starts)
        codes = self._index.find(hashes)
        if len(missing := np.flatnonzero(codes < 0)):
            new, first = np.unique(hashes[missing], return_index=True)
            if self._index.count + len(new) > REMEMBERED:
                self._forget()
                missing = np.arange(len(hashes))
                new, first = np.unique(hashes, return_index=True)
            # A batch with more new pieces than are ever kept gets a larger index for itself.
            if len(new) > REMEMBERED:
                self._index = HashIndex(1 << int(len(new)).bit_length())
            raw = data.tobytes()
            chosen = missing[first]
            self._learn(new, [raw[a:b].decode("utf-8", "replace") for a, b in zip(
                starts[chosen].tolist(), stops[chosen].tolist())])
            codes[missing] = self._index.find(hashes[missing])
        begins, ends = self._ends[:-1], self._ends[1:]
        lengths = (ends - begins)[codes]
        first = np.searchsorted(starts, offsets) if len(data) else np.zeros(len(offsets), np.int64)
        places = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        bounds = places[first]
        ids = self._ids[spread(begins[codes], lengths)]
        sentence = np.zeros(len(starts), bool)
        if len(starts):
            sentence[1:] = _SENTENCE_END[data[stops[:-1] - 1]]
        at = places[:-1]
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            at = at + text_of
            bounds = bounds + np.arange(len(bounds))
        return Encoded(ids, bounds, at, sentence)


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder_for(spec: str) -> PieceEncoder:
    """The process's encoder for a tokenizer, made once and kept between tasks."""
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = PieceEncoder(spec)
    return _ENCODERS[spec]


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON text, read on the driver and sent along with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
