"""Near-duplicate documents by a MinHash LSH forest and exact verification.

Each tree of the forest gives a text a label, a row of MinHash values of its
word shingles.  The texts of a tree form a prefix trie: those whose labels
begin alike stand below one node.  Texts first meet if a long prefix is equal in
some tree, which few but similar ones share.  Those that meet are verified by
their exact Jaccard similarity, and the similarities of the links found tell
how many links of that kind the prefix lets meet.  While that share is below
the target, the prefix is shortened by one value and more texts meet.

Documents with the same words are joined first and count as copies of one
text, so a text with many copies is compared once.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.buffers import find_words, flatten, shingle_hashes, slices
from hirelens.operators.components import connected_components
from hirelens.llm.similar import SHINGLE_WORDS, verify_groups
from hirelens.session import stage

TREES, LABEL_VALUES = 24, 7
VALUE_BYTES = 2  # the lower half of a MinHash value; equal halves of different values only add candidates
_SMALL_BATCH = 512 << 10  # text whose shingles stay in the processor's cache


def meeting_chance(similarity: np.ndarray, length: int, trees: int = TREES) -> np.ndarray:
    """Probability that two texts share a prefix of ``length`` values in some tree."""
    return 1 - (1 - similarity ** length) ** trees


def tree_labels(words, trees: int, length: int) -> np.ndarray:
    """Per document with words, the labels of all trees: ``trees * length`` MinHash values."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 31, trees * length, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, trees * length, dtype=np.uint32)
    counts = np.diff(words.first)
    sizes = np.where(counts < SHINGLE_WORDS, np.minimum(counts, 1), counts - SHINGLE_WORDS + 1)
    run = shingle_hashes(words.hashes, SHINGLE_WORDS)
    parts = [run[a:a + n] if c >= SHINGLE_WORDS else shingle_hashes(words.hashes[a:a + c], int(c))
             for a, c, n in zip(words.first[:-1].tolist(), counts.tolist(), sizes.tolist()) if n]
    values = (np.concatenate(parts) >> np.uint64(32)).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    return np.stack([np.minimum.reduceat(values * factor + shift, starts).astype(np.uint16)
                     for factor, shift in zip(factors, shifts)], axis=1)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def text_labels(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, words, labels): a digest of the text's words, and its labels in all trees; both null without words."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in slices(batch.column("text"), _SMALL_BATCH):
                part = batch.slice(first, stop - first)
                words = find_words(*flatten(_lower(part.column("text"))))
                bounds, data = (words.first * 8).tolist(), words.hashes.tobytes()
                digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() if b > a else None
                           for a, b in zip(bounds[:-1], bounds[1:])]
                some = np.diff(words.first) > 0
                labels = iter(tree_labels(words, TREES, LABEL_VALUES) if some.any() else ())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(digests, pa.binary()),
                     pa.array([next(labels).tobytes() if s else None for s in some], pa.binary())],
                    ["key", "words", "labels"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(sign, f"key {kind}, words binary, labels binary")


def texts_below_nodes(texts: DataFrame, length: int) -> DataFrame:
    """Links (a, b) from each text to the first one below the same trie node, for prefixes of ``length`` values."""
    label = F.substring("labels", F.col("tree") * LABEL_VALUES * VALUE_BYTES + 1, F.lit(length * VALUE_BYTES))
    placed = texts.select("words", "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")) \
        .select("words", F.xxhash64("tree", label).alias("trie_node"))
    first = placed.groupBy("trie_node").agg(F.min("words").alias("b"), F.max("words").alias("last")) \
        .where("b != last").drop("last")
    return placed.join(first, "trie_node").select(F.col("words").alias("a"), "b")


def similar_texts(texts: DataFrame, bodies: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Verified links between texts, from the longest prefix whose estimated recall reaches the target.

    Without any link there is nothing to estimate from.  The prefix then
    shortens until texts at the threshold itself meet often enough, which is
    also where it ends otherwise.
    """
    for length in range(LABEL_VALUES, 0, -1):
        candidates = connected_components(texts_below_nodes(texts, length))
        wanted = texts.select("words", "key", "copies").join(candidates.withColumnRenamed("node", "words"), "words")
        found = _matching(wanted.alias("w").join(bodies.alias("d"), F.expr("w.key <=> d.key"))
                          .select(F.col("root").alias("group"), F.col("words").alias("node"), "copies", "text"))
        verified = stage(verify_groups(found, threshold, functools.partial(meeting_chance, length=length)),
                         "ngram_links")
        links, unmet = verified.agg(F.sum("links"), F.sum("unmet")).first()
        if meeting_chance(threshold, length) >= recall or links and links >= recall * (links + unmet):
            break
    return verified


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                    recall: float = 0.9995) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if the Jaccard similarity of their five-word
    shingles is ``threshold`` or more; case and punctuation do not count.
    ``recall`` is the share of links to find at least.  Classes are the
    connected components of the links; ``class_id`` is the smallest key among
    them and ``links`` counts a document's partners, copies included.  Texts
    without words (null and empty ones too) are linked to none.  Keys may be
    null or repeat: each row counts as a document.  An empty table gives none.

    Returns one row per row of ``docs``: the key, ``class_id``, ``links``.
    """
    signed = stage(text_labels(docs, key, text), "ngram_labels")
    texts = stage(signed.where("words IS NOT NULL").groupBy("words").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), F.first("labels").alias("labels")), "ngram_texts")
    bodies = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    verified = similar_texts(texts, bodies, threshold, recall)
    roots = connected_components(verified.select(F.col("node").alias("a"), F.col("near").alias("b")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = texts.select("words", "key", "copies") \
        .join(roots.withColumnRenamed("node", "words"), "words", "left") \
        .join(links.withColumnRenamed("node", "words"), "words", "left") \
        .withColumn("root", F.coalesce("root", "words"))
    smallest = classes.groupBy("root").agg(F.min("key").alias("class_id"))
    classes = classes.join(smallest, "root") \
        .select("words", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.select("key", "words").join(classes, "words", "left") \
        .select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
                F.coalesce("links", F.lit(0)).alias("links"))


def _matching(found: DataFrame) -> DataFrame:
    """Rows whose text has the node's words: a key may also stand for other texts."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = find_words(*flatten(_lower(batch.column("text"))))
            bounds, data = (words.first * 8).tolist(), words.hashes.tobytes()
            right = [hashlib.blake2b(data[a:b], digest_size=16).digest() == node
                     for a, b, node in zip(bounds[:-1], bounds[1:], batch.column("node").to_pylist())]
            yield batch.filter(pa.array(right, pa.bool_()))

    return found.mapInArrow(match, found.schema)
