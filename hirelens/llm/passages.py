"""Passages that repeat across documents: shared word runs and paragraph MinHash banding.

Word runs find what is copied word for word, wherever it starts and across line
breaks.  Of every ``RUN_WORDS`` words, at least one short sequence is chosen by
its hash alone, so copies choose the same ones.  First only the hashes are
counted, which leaves a compact filter of the sequences that several documents
hold.  Their places are then shuffled with the words on both sides, and every
run of ``RUN_WORDS`` words around a sequence that another document holds too is
copied.  The places of a very frequent sequence are shuffled by the whole run
instead, so they spread over tasks and none has to remember many of them.
Where a text says the same few words over and over, its equal places are one row.

Paragraphs find what is copied with small changes.  A text is cut into paragraphs at its line breaks and, since a copied passage
may stand inside a line, also after sentences whose last two words hash to an
even number.  Such cuts depend on the words around them only, so a passage is
cut alike wherever it is pasted.

Paragraphs meet when a band of their MinHash signature is equal; bands are
added until a pair at the similarity threshold meets with the target
probability.  Those that meet are verified by exact Jaccard similarity of their
shingles, and similar ones form classes by connected components.  Of each class
the copy in the first document stays.  Neighbouring repeated paragraphs and runs
count as one passage, and only passages of some length count; the few words
between two of them belong to it only if the first copy has the same ones there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.buffers import binary_array, find_words, flatten, mix, shingle_hashes, slices
from hirelens.operators.components import connected_components
from hirelens.llm.ngram_join import _lower
from hirelens.llm.similar import SHINGLE_WORDS, verify_groups
from hirelens.llm.columns import unused_name
from hirelens.session import stage

LEAST_WORDS = 6  # shorter paragraphs are not compared; they go with their neighbours
PASSAGE_WORDS = 30
RUN_WORDS, SEED_WORDS = 20, 10  # copied runs of so many words are found, by sequences of so many
REACH = RUN_WORDS - SEED_WORDS  # words compared on each side of a sequence
BAND_VALUES = 3  # fewer let paragraphs meet that have little in common, and chains of them join up
FREQUENT_PLACES = 1 << 16  # places up to which a sequence is compared in one task
FILTER_BITS = 1 << 28  # size of the filter of repeated sequences
BITMAP_BITS = 1 << 15  # bits of one bitmap of Spark's
_ENDS = np.isin(np.arange(256), list(b".!?"))


@dataclass
class Paragraphs:
    """Paragraphs of a batch: word range, byte range, document and a hash of the words."""

    first: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    document: np.ndarray
    hashes: np.ndarray


def bands_for(threshold: float, recall: float, values: int = BAND_VALUES) -> int:
    """Bands of ``values`` MinHash values each with which a pair at the threshold meets often enough."""
    bands = 1
    while 1 - (1 - threshold ** values) ** bands < recall:
        bands += 1
    return bands


def cut_paragraphs(data: np.ndarray, offsets: np.ndarray, words) -> Paragraphs:
    """Paragraphs of ``LEAST_WORDS`` or more words; each reaches to the start of the next."""
    count = len(words.starts)
    if not count:
        none = np.zeros(0, np.int64)
        return Paragraphs(none, none, none, none, none, np.zeros(0, np.uint64))
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    begins = np.zeros(count, bool)
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    lines = np.cumsum(data == 10)
    begins[1:] |= lines[words.starts[1:]] > lines[words.ends[:-1] - 1]
    after = np.minimum(words.ends[:-1], len(data) - 2)
    sentence = _ENDS[data[after]] & (data[after + 1] <= 32)
    last_two = words.hashes[:-1].copy()
    last_two[1:] += words.hashes[:-2] * np.uint64(0xA24BAED4963EE407)
    begins[1:] |= sentence & (mix(last_two) & np.uint64(1) == 0)
    first = np.flatnonzero(begins)
    sizes = np.diff(np.append(first, count))
    places = np.arange(count) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
    hashes = mix(np.add.reduceat(words.hashes * powers[places], first))
    starts, own = words.starts[first], document[first]
    stops = np.append(starts[1:], len(data))
    stops = np.minimum(stops, offsets[own + 1])
    kept = sizes >= LEAST_WORDS
    return Paragraphs(first[kept], sizes[kept], starts[kept], stops[kept], own[kept], hashes[kept])


def _band_values(words, paragraphs: Paragraphs, bands: int, values: int) -> np.ndarray:
    """Hash of each paragraph's ``values`` MinHash values per band, as (band, paragraph)."""
    run = shingle_hashes(words.hashes, SHINGLE_WORDS)
    sizes = paragraphs.words - SHINGLE_WORDS + 1
    # reduceat takes start, stop, start, ...; every other result is a paragraph's.
    edges = np.stack([paragraphs.first, paragraphs.first + sizes], 1).ravel()
    run = np.append(run, np.full(SHINGLE_WORDS, np.iinfo(np.uint64).max, np.uint64))
    run = (run >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, (bands, values), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, (bands, values), dtype=np.uint32)
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], len(sizes), 1)
    for band in range(bands):
        for factor, shift in zip(factors[band], shifts[band]):
            least = np.minimum.reduceat(run * factor + shift, edges)[::2]
            keys[band] = mix(keys[band] * np.uint64(0x9E3779B97F4A7C15) + least)
    return keys


def _document_id() -> F.col:
    """Tells rows apart by key and text; fully repeated rows are one document."""
    return F.xxhash64("key", "text")


def _met_paragraphs(rows: DataFrame, bands: int) -> DataFrame:
    """(a, b) hashes of paragraphs that share a band, b the smallest; a = b for one that just repeats."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in slices(batch.column("text"), 512 << 10):  # stays in the processor's cache
                data, offsets = flatten(_lower(batch.column("text").slice(begin, stop - begin)))
                words = find_words(data, offsets)
                found = cut_paragraphs(data, offsets, words)
                if not len(found.first):
                    continue
                # Copies within the batch are one row, so a common paragraph moves as a few rows per task.
                order = np.lexsort((found.document, found.hashes))
                hashes, owner = found.hashes[order], found.document[order]
                new = np.append(True, hashes[1:] != hashes[:-1])
                other = np.append(True, (owner[1:] != owner[:-1]) | new[1:])
                starts = np.flatnonzero(new)
                seen = np.add.reduceat(other.astype(np.int64), starts)
                values = _band_values(words, found, bands, BAND_VALUES)[:, order[starts]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.ravel().view(np.int64)),
                     pa.array(np.tile(hashes[starts].view(np.int64), bands)),
                     pa.array(np.tile(seen, bands).astype(np.int32))], ["band", "paragraph", "seen"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of equal bands in sorted rows; a run may go on in the next batch."""
        band, root, waiting, count = None, None, None, 0
        for batch in batches:
            bands_, paragraphs, seen = (batch.column(c).to_numpy() for c in ("band", "paragraph", "seen"))
            if not len(bands_):
                continue
            new = np.append(bands_[0] != band, bands_[1:] != bands_[:-1])
            starts = np.flatnonzero(new)
            roots = np.where(np.cumsum(new) > 0, paragraphs[starts][np.maximum(np.cumsum(new) - 1, 0)]
                             if len(starts) else root, root if root is not None else 0)
            a, b = paragraphs[paragraphs != roots], roots[paragraphs != roots]
            # A paragraph repeats if its rows in this run count two documents or more.
            group = np.append(True, new[1:] | (paragraphs[1:] != paragraphs[:-1]))
            at = np.flatnonzero(group)
            totals = np.add.reduceat(seen.astype(np.int64), at)
            if not new[0] and paragraphs[0] == waiting:
                totals[0] += count
            again = paragraphs[at[totals > 1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(a, again)), pa.array(np.append(b, again))], ["a", "b"])
            band, root, waiting, count = bands_[-1], roots[-1], paragraphs[-1], int(totals[-1])

    return rows.mapInArrow(sign, "band bigint, paragraph bigint, seen int") \
        .repartition("band").sortWithinPartitions("band", "paragraph") \
        .mapInArrow(meet, "a bigint, b bigint").distinct()


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` neighbouring values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def chosen_places(words) -> np.ndarray:
    """First words of the chosen sequences: the smallest hash of any ``REACH + 1`` neighbouring ones."""
    hashes = shingle_hashes(words.hashes, SEED_WORDS)
    if not len(hashes):
        return np.zeros(0, np.int64)
    most = np.iinfo(np.uint64).max
    ends = np.repeat(words.first[1:], np.diff(words.first))[:len(hashes)]
    hashes[np.arange(len(hashes)) + SEED_WORDS > ends] = most  # goes on in the next text
    edge = np.full(REACH, most, np.uint64)
    least = _slide(np.concatenate([edge, hashes, edge]), REACH + 1, np.minimum)
    return np.flatnonzero((hashes == _slide(least, REACH + 1, np.maximum)) & (hashes != most))


def _surroundings(words, at: np.ndarray) -> np.ndarray:
    """``REACH`` words before and after each sequence, as 16 bits of their hashes; 0 stands for no word."""
    own = np.searchsorted(words.first, at, "right") - 1
    beside = at[:, None] + np.append(np.arange(-REACH, 0), np.arange(SEED_WORDS, SEED_WORDS + REACH))
    inside = (beside >= words.first[own][:, None]) & (beside < words.first[own + 1][:, None])
    short = np.append(np.maximum(words.hashes.astype(np.uint16), 1), np.uint16(0))
    return short[np.where(inside, beside, len(short) - 1)]


def chosen_stretches(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chosen sequences: hash, first word, and the words from there to the last place of the stretch.

    Equal sequences with equal surroundings share every run around them.  Those
    of a text whose runs meet are one stretch, so a few words said hundreds of
    times in a row are a few stretches.
    """
    at = chosen_places(words)
    seeds = shingle_hashes(words.hashes, SEED_WORDS)[at]
    order = np.argsort(seeds, kind="stable")
    at, seeds = at[order], seeds[order]
    own = np.searchsorted(words.first, at, "right")
    goes_on = (seeds[1:] == seeds[:-1]) & (own[1:] == own[:-1]) & (np.diff(at) <= RUN_WORDS)
    near = np.flatnonzero(goes_on)
    goes_on[near] = (_surroundings(words, at[near]) == _surroundings(words, at[near + 1])).all(axis=1)
    some = len(at) > 0
    starts, ends = np.flatnonzero(np.append(some, ~goes_on)), np.flatnonzero(np.append(~goes_on, some))
    return seeds[starts], at[starts], at[ends] - at[starts]


def _is_set(bits: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    at = sequences & np.uint64(FILTER_BITS - 1)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _repeated_sequences(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bits, by hash, of the chosen sequences that stand at several places, and the sorted hashes of frequent ones.

    The number of bits is fixed.  With so many repeated sequences that most bits are
    set they let more places through, which costs shuffle but changes no result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in slices(batch.column("text"), 2 << 20):
                words = find_words(*flatten(_lower(batch.column("text").slice(begin, stop - begin))))
                hashes, places = np.unique(chosen_stretches(words)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(places)], ["seed", "places"])

    slot = F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1))
    found = rows.mapInArrow(count, "seed bigint, places bigint").groupBy("seed").agg(F.sum("places").alias("places")) \
        .where("places > 1").select(F.floor(slot / BITMAP_BITS).alias("bitmap"), (slot % BITMAP_BITS).alias("bit"),
                                    F.when(F.col("places") > FREQUENT_PLACES, F.col("seed")).alias("frequent")) \
        .groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("bits"), F.collect_list("frequent").alias("frequent"))
    bits = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    frequent: list[int] = []
    for row in found.toLocalIterator():
        bits[row.bitmap] = np.frombuffer(row.bits, np.uint8)
        frequent += row.frequent
    return bits.ravel(), np.sort(np.array(frequent, np.int64))


def _by_run(around: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words around each place once per alignment of a run, without the words outside it, and a hash of the run."""
    alone = np.repeat(around, REACH + 1, axis=0)
    first = np.tile(np.arange(REACH + 1), len(around))[:, None]
    column = np.arange(2 * REACH)
    alone[(column < first) | (column >= first + REACH)] = 0
    factors = np.random.default_rng(19).integers(1, 1 << 62, 2 * REACH).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    return alone, mix(np.repeat(seeds, REACH + 1) + mix(alone * factors).sum(axis=1, dtype=np.uint64))


def _shared_windows(table: pa.Table, told: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Copied runs around equal sequences, sorted by document, and the rows that later ones may equal.

    A run of ``RUN_WORDS`` words around a sequence has one of ``REACH + 1``
    alignments.  For each, places with equal words share a number; the first
    document with it keeps its words, in others they are removed.

    The first rows may come from an earlier call, with the words before and after
    them that were ``told`` to stay.  They are given again only if more words stay.
    The last result is ``told`` for all rows.
    """
    seed, document, place, more = (table[c].to_numpy() for c in ("seed", "document", "place", "more"))
    around = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint16).reshape(-1, 2 * REACH)
    rng = np.random.default_rng(17)
    factors = rng.integers(1, 1 << 62, 2 * REACH).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    none = np.zeros((len(seed), 1), np.uint64)
    total = np.hstack([none, np.cumsum(mix(around * factors), axis=1, dtype=np.uint64)])
    missing = np.hstack([none, np.cumsum(around == 0, axis=1, dtype=np.uint64)])
    removed = np.full((2, len(seed)), -1)  # words before and after the sequence
    old = np.hstack([told, removed[:, told.shape[1]:]])
    kept = old.copy()
    origin, in_first = np.arange(len(seed)), np.zeros(len(seed), bool)
    for before in range(REACH + 1):
        first, stop = REACH - before, 2 * REACH - before
        inside = np.flatnonzero(missing[:, stop] == missing[:, first])
        if not len(inside):
            continue
        numbers = mix(total[inside, stop] - total[inside, first] + seed[inside].view(np.uint64))
        order = np.argsort(numbers, kind="stable")
        at, numbers = inside[order], numbers[order]
        starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
        sizes = np.diff(np.append(starts, len(at)))
        earliest = np.repeat(at[starts], sizes)
        shared = document[earliest] != np.repeat(document[at[starts + sizes - 1]], sizes)
        own = document[at] == document[earliest]
        in_first[at[own]] = True
        for extent, chosen in ((removed, shared & ~own), (kept, shared & own)):
            extent[0, at[chosen]] = np.maximum(extent[0, at[chosen]], before)
            extent[1, at[chosen]] = np.maximum(extent[1, at[chosen]], REACH - before)
        origin[at[shared & ~own]] = earliest[shared & ~own]
    removed[:, :told.shape[1]] = -1  # given when they were new
    gone, stays = np.flatnonzero(removed[0] >= 0), np.flatnonzero((kept > old).any(axis=0))
    own = np.append(gone, stays)
    before, after = np.hstack([removed[:, gone], kept[:, stays]])
    return pa.RecordBatch.from_arrays(
        [pa.array(document[own]), table["key"].take(pa.array(own)).combine_chunks(),
         pa.array(place[own].astype(np.int64) - before), pa.array(before + more[own] + SEED_WORDS + after), pa.array(seed[own]),
         table["key"].take(pa.array(np.append(origin[gone], stays))).combine_chunks(),
         pa.array(np.arange(len(own)) < len(gone))],
        ["document", "key", "first_word", "words", "class_id", "first_in", "removed"]), np.flatnonzero(in_first), kept


def _copied_runs(rows: DataFrame) -> DataFrame:
    """Word runs that an earlier document holds too (``removed``), and their first copies.

    The places of a sequence are read in order of their documents.  Of those
    behind it, a task keeps the ones whose surroundings differ and their repeats
    in the same document, so copies in others take no memory.  A place of a frequent sequence has a row per run around it.
    """
    repeated = rows.sparkSession.sparkContext.broadcast(_repeated_sequences(rows))
    kind = rows.schema["key"].dataType.simpleString()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(begin, stop - begin) for b in batches for begin, stop in slices(b.column("text"), 2 << 20)):
            words = find_words(*flatten(_lower(part.column("text"))))
            seeds, at, more = chosen_stretches(words)
            bits, frequent = repeated.value
            some = _is_set(bits, seeds)
            seeds, at, more = seeds[some], at[some], more[some]
            around = _surroundings(words, at)
            groups, often = seeds, np.isin(seeds.view(np.int64), frequent)
            if often.any():
                alone, runs = _by_run(around[often], seeds[often])
                whole = np.count_nonzero(alone, axis=1) == REACH
                order = np.append(np.flatnonzero(~often), np.repeat(np.flatnonzero(often), REACH + 1)[whole])
                around, groups = np.vstack([around[~often], alone[whole]]), np.append(seeds[~often], runs[whole])
                seeds, at, more = seeds[order], at[order], more[order]
            own = np.searchsorted(words.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(groups.view(np.int64)), pa.array(seeds.view(np.int64)), part.column("key").take(pa.array(own)),
                 part.column("document").take(pa.array(own)), pa.array((at - words.first[own]).astype(np.int32)),
                 pa.array(more.astype(np.int32)), binary_array(around.ravel(), np.arange(len(at) + 1) * 2 * REACH)],
                ["group", "seed", "key", "document", "place", "more", "around"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, told = None, np.zeros((2, 0), np.int64)  # rows of the last group so far that later ones may equal
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]).combine_chunks() if waiting is not None else table
            found, first, told = _shared_windows(table, told)
            yield found
            groups = table["group"].to_numpy()
            first = first[groups[first] == groups[-1]]
            waiting, told = table.take(pa.array(first)), told[:, first]

    return rows.mapInArrow(places, f"group bigint, seed bigint, key {kind}, document bigint, place int, more int, "
                                   "around binary") \
        .repartition("group").sortWithinPartitions("group", "key", "document", "place") \
        .mapInArrow(compare, f"document bigint, key {kind}, first_word bigint, words bigint, class_id bigint, "
                             f"first_in {kind}, removed boolean")


def words_after(words, found: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
    """Number and hash of the few words between each paragraph and the next one; 0 and 0 if none or more."""
    start = found.first + found.words
    stop = words.first[found.document + 1]
    stop[:-1] = np.minimum(stop[:-1], found.first[1:])
    count = np.where(stop - start < LEAST_WORDS, stop - start, 0)
    hashes = np.zeros(len(count), np.uint64)
    for step in range(LEAST_WORDS - 1):
        more = count > step
        hashes[more] = mix(hashes[more] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[start[more] + step])
    return count, hashes.view(np.int64)


def _paragraph_rows(rows: DataFrame) -> DataFrame:
    """Every paragraph with its document, place in words, hash and text, and the few words after it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in slices(batch.column("text"), 2 << 20):
                part = batch.slice(begin, stop - begin)
                lowered = _lower(part.column("text"))
                data, offsets = flatten(lowered)
                words = find_words(data, offsets)
                found = cut_paragraphs(data, offsets, words)
                if not len(found.first):
                    continue
                count, after = words_after(words, found)
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("document").take(pa.array(found.document)), part.column("key").take(pa.array(found.document)),
                     pa.array(found.first - words.first[found.document]), pa.array(found.words),
                     pa.array(count), pa.array(after), pa.array(found.hashes.view(np.int64)),
                     pa.array([raw[a:b].decode() for a, b in zip(found.starts.tolist(), found.stops.tolist())], pa.string())],
                    ["document", "key", "first_word", "words", "words_after", "after", "paragraph", "text"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"document bigint, key {kind}, first_word bigint, words bigint, "
                                "words_after bigint, after bigint, paragraph bigint, text string")


def _with_characters(found: DataFrame, rows: DataFrame) -> DataFrame:
    """``found`` with start and stop as characters; a passage reaches to the start of the next word."""
    names = [c for c in found.columns if c != "document"]
    listed = found.groupBy("document").agg(F.collect_list(F.struct(*names)).alias("found"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in slices(batch.column("text"), 2 << 20):
                part = batch.slice(begin, stop - begin)
                data, offsets = flatten(_lower(part.column("text")))
                words = find_words(data, offsets)
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                own = part.column("found").value_lengths().to_numpy()
                own = np.repeat(np.arange(len(own)), own)
                held = pa.RecordBatch.from_struct_array(part.column("found").flatten())
                first = words.first[own] + held.column("first_word").to_numpy()
                after = first + held.column("length").to_numpy()
                stops = np.where(after < words.first[own + 1], np.append(words.starts, 0)[after], offsets[own + 1])
                origin = characters[offsets[own]]
                yield pa.RecordBatch.from_arrays(
                    [part.column("document").take(pa.array(own)), *[held.column(n) for n in names],
                     pa.array(characters[words.starts[first]] - origin), pa.array(characters[stops] - origin)],
                    ["document", *names, "start", "stop"])

    kinds = ", ".join(f"{n} {found.schema[n].dataType.simpleString()}" for n in names)
    return rows.select("document", "text").join(listed, "document") \
        .mapInArrow(locate, f"document bigint, {kinds}, start bigint, stop bigint") \
        .dropDuplicates(["document", "removed", "first_word"])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                      recall: float = 0.99, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages that several documents share, one row per document and passage.

    A passage of ``least_words`` or more may have a few words of its own in
    between, such as a name in a letter; each part around them is then a row.

    Columns: the key, ``document`` (tells rows with equal keys apart),
    ``start`` and ``stop`` (characters of the text), ``words``, ``class_id`` of
    the first paragraph, ``first_in`` (key of the document whose copy stays)
    and ``removed`` (false for the copy that stays).  Case and punctuation do
    not count.  Null and empty texts have no passages; fully repeated rows are
    one document.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("document", _document_id())
    met = stage(_met_paragraphs(rows, bands_for(threshold, recall)), "passage_bands")
    groups = connected_components(met)
    held = stage(_paragraph_rows(rows).join(groups.withColumnRenamed("node", "paragraph"), "paragraph"), "passages")
    several = groups.groupBy("root").count().where("count > 1").select("root")
    different = held.join(several, "root", "left_semi").groupBy("paragraph") \
        .agg(F.first("root").alias("group"), F.count("*").alias("copies"), F.first("text").alias("text")) \
        .withColumnRenamed("paragraph", "node")
    similar = verify_groups(different, threshold).select(F.col("node").alias("a"), F.col("near").alias("b"))
    classes = connected_components(similar)
    named = held.drop("text", "root").join(classes.withColumnRenamed("node", "paragraph"), "paragraph", "left") \
        .withColumn("class_id", F.coalesce("root", "paragraph")).drop("root")
    first = named.groupBy("class_id").agg(F.min(F.struct("key", "document", "first_word", "after")).alias("first"),
                                          F.max(F.struct("key", "document")).alias("last")) \
        .where("first.document != last.document").select(
            "class_id", F.col("first.key").alias("first_in"), F.col("first.document").alias("kept_in"),
            F.col("first.after").alias("kept_after"))
    marked = named.join(first, "class_id").withColumn("removed", F.col("document") != F.col("kept_in")) \
        .withColumn("words", F.expr("words + IF(removed AND after = kept_after, words_after, 0)"))
    parts = marked.select("document", "key", "first_word", "words", "class_id", "first_in", "removed") \
        .union(_copied_runs(rows)).withColumn("end", F.col("first_word") + F.col("words"))
    in_order = Window.partitionBy("document", "removed").orderBy("first_word", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    runs = parts.withColumn("apart", F.coalesce(F.col("first_word") - reached, F.lit(LEAST_WORDS))) \
        .withColumn("run", F.sum((F.col("apart") >= LEAST_WORDS).cast("int")).over(so_far)) \
        .withColumn("part", F.sum((F.col("apart") > 0).cast("int")).over(so_far))
    found = runs.groupBy("document", "removed", "run", "part").agg(
        F.first("key").alias("key"), F.min("first_word").alias("first_word"),
        (F.max("end") - F.min("first_word")).alias("length"),
        F.min_by("class_id", "first_word").alias("class_id"), F.min_by("first_in", "first_word").alias("first_in")) \
        .withColumn("together", F.sum("length").over(Window.partitionBy("document", "removed", "run"))) \
        .where(F.col("together") >= least_words).drop("run", "part", "together")
    return _with_characters(found, rows).select(
        F.col("key").alias(key), "document", "start", "stop", F.col("length").alias("words"), "class_id", "first_in",
        "removed")


def remove_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the passages marked as removed; all other rows and columns stay as they are."""
    spans = passages.where("removed").groupBy("document") \
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        def without(body, found):
            if found is None:
                return body
            parts, at = [], 0
            for span in found:
                parts.append(body[at:span["start"]])
                at = span["stop"]
            return "".join([*parts, body[at:]])
        return texts.combine(spans, without)

    names = [F.col(f"`{n}`") for n in docs.columns]
    key_name, spans_name = unused_name(docs, "document key"), unused_name(docs, "document spans")
    marked = docs.withColumn(key_name, F.xxhash64(F.col(key), F.coalesce(F.col(text), F.lit("")))) \
        .join(spans.withColumnsRenamed({"document": key_name, "spans": spans_name}), key_name, "left")
    left = F.when(F.col(spans_name).isNull(), F.col(f"`{text}`")).otherwise(cut(F.col(f"`{text}`"), F.col(spans_name)))
    return marked.withColumn(text, left).select(*names)
