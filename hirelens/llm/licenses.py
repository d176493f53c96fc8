"""Finding licence statements by an exact set-similarity join with templates.

A text's words are grouped into overlapping blocks, at least twice as long as the
template, so that every copy of it lies whole in one.  A template is found where
a block holds at least a given share of the template's distinct words.  Words
are ordered by how often they occur in all documents, rarest first: a block can
only reach the share if it holds one of the template's first few words
(prefix filter), if it is long enough (length filter), and if enough template
words are left after the first one met (positional filter).  What passes is
counted exactly, so the filters lose nothing.

Set phrases and short templates are found besides, as words that stand one after another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.buffers import Words, find_words, flatten, slices

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Statements that licences ask to be copied, and common short notices.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance": "apache",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc",
    "Licensed under CC BY 4.0": "cc",
}
SHORT_WORDS = 10  # templates of fewer words hold too little to go by a share: they have to stand word for word
BLOCK_WORDS = 32  # at least; blocks start every half block, so every run of half their words lies in one


def _words(text: str) -> np.ndarray:
    return find_words(*flatten(pa.array([text]))).hashes


def _documents(words: Words, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, places, "right") - 1


def word_counts(docs: DataFrame, wanted: np.ndarray, text: str) -> dict[int, int]:
    """How often each wanted word hash occurs in all texts."""
    wanted = np.unique(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for first, stop in slices(batch.column("text")):
                hashes = find_words(*flatten(batch.column("text").slice(first, stop - first))).hashes
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                totals += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(totals)], ["word", "seen"])

    # One row per template word.
    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "word bigint, seen bigint") \
        .groupBy("word").agg(F.sum("seen").alias("seen")).collect()
    return {int(wanted[r["word"]]): r["seen"] for r in rows}


def _blocks_with(words: Words, template: np.ndarray, half: int, share: float) -> list[tuple[int, float]]:
    """(document, share of the template) of every block of ``2 * half`` words that reaches it; template rarest first."""
    needed = math.ceil(share * len(template) - 1e-9)
    prefix = template[:len(template) - needed + 1]
    met = np.flatnonzero(np.isin(words.hashes, prefix))
    doc = _documents(words, met)
    block = (met - words.first[doc]) // half
    candidates = np.unique(np.stack([np.tile(doc, 2), np.concatenate([block, np.maximum(block - 1, 0)])], 1), axis=0)
    found = []
    for doc, block in candidates.tolist():
        start = int(words.first[doc]) + block * half
        held = words.hashes[start:min(start + 2 * half, int(words.first[doc + 1]))]
        if len(held) < needed:
            continue
        present = np.isin(template, held)
        if len(template) - int(np.argmax(present)) >= needed and present.sum() >= needed:
            found.append((doc, float(present.mean())))
    return found


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", share: float = 0.8,
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence statements of every whole text, one row per document.

    Columns: the key, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, else
    null), ``base_labels``, ``labels`` (templates too; both distinct, sorted,
    joined by commas) and ``score``, the largest share of a template found, 1
    with a phrase or a short template, 0 if none reaches ``share``.  Null reads as the empty text.
    Only the key and text columns are read.
    """
    sought = [(_words(p), label, True) for p, label in phrases.items()] \
        + [(words, label, False) for t, label in templates.items() if len(words := _words(t)) < SHORT_WORDS]
    sets = [(np.unique(_words(t)), max(BLOCK_WORDS // 2, len(_words(t))), label) for t, label in templates.items()
            if len(_words(t)) >= SHORT_WORDS]
    counts = word_counts(docs, np.concatenate([s for s, _, _ in sets]), text) if sets else {}
    ordered = [(np.array(sorted(s.tolist(), key=lambda w: (counts.get(w, 0), w)), np.uint64), half, label)
               for s, half, label in sets]
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in slices(batch.column("text")):
                part = batch.slice(begin, stop - begin)
                words, size = find_words(*flatten(part.column("text"))), part.num_rows
                count, score = np.zeros(size, np.int64), np.zeros(size)
                first, last = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
                base, labels = [set() for _ in range(size)], [set() for _ in range(size)]
                for phrase, label, is_base in sought:
                    at = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
                    for step in range(1, len(phrase)):
                        at = at[words.hashes[at + step] == phrase[step]]
                    doc = _documents(words, at)
                    inside = at + len(phrase) <= words.first[doc + 1]
                    at, doc = at[inside], doc[inside]
                    score[doc] = 1.0
                    for d in np.unique(doc).tolist():
                        labels[d].add(label)
                        if is_base:
                            base[d].add(label)
                    if is_base:
                        np.add.at(count, doc, 1)
                        np.minimum.at(first, doc, at - words.first[doc])
                        np.maximum.at(last, doc, at - words.first[doc])
                for template, half, label in ordered:
                    for d, held in _blocks_with(words, template, half, share):
                        labels[d].add(label)
                        score[d] = max(score[d], held)
                none = count == 0
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(np.diff(words.first)), pa.array(count),
                     pa.array(first, mask=none), pa.array(last, mask=none),
                     pa.array([",".join(sorted(b)) for b in base], pa.string()),
                     pa.array([",".join(sorted(x)) for x in labels], pa.string()), pa.array(score)],
                    ["key", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return rows.mapInArrow(scan, f"key {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                 "base_labels string, labels string, score double").withColumnRenamed("key", key)
