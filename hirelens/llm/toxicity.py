"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are the single words, neighbouring pairs and pairs with one word
between them that a text holds, each counted once and hashed to 2^24 places.
FTRL-proximal training gives every place its own learning rate and drives the
weights of uninformative ones to exactly zero, so the model is a short list
of (place, weight) that goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.buffers import Words, distinct, find_words, flatten, mix, slices

PLACES = 1 << 24
LEAST_DOCUMENTS = 5
FEATURE_BYTES = 512 << 10  # text to find features in at a time; they take many times its room on the way
TRAINING_ROWS = 20_000  # labelled documents that the weights are learned from, at most


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(document, place) of every word, neighbouring pair and pair around one word; repeats included."""
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    docs, places = [doc], [words.hashes]
    for gap, salt in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        pairs = np.flatnonzero(doc[gap:] == doc[:-gap]) if len(doc) > gap else np.zeros(0, np.int64)
        docs.append(doc[pairs])
        places.append(mix(words.hashes[pairs] * np.uint64(salt) + words.hashes[pairs + gap]))
    return np.concatenate(docs), (np.concatenate(places) & np.uint64(PLACES - 1)).astype(np.int64)


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, places: int, passes: int = 4, alpha: float = 2.0, beta: float = 1.0,
               l1: float = 5.0, l2: float = 0.0, seed: int = 5) -> tuple[float, np.ndarray]:
    """(bias, weights) from each row's distinct feature places, below ``places``, and 0/1 label."""
    total, squares = np.zeros(places), np.zeros(places)
    bias, bias_squares = 0.0, 1.0
    rng = np.random.default_rng(seed)

    def weights_at(at: np.ndarray | slice) -> np.ndarray:
        z = total[at]
        return np.where(np.abs(z) <= l1, 0.0,
                        (np.sign(z) * l1 - z) / ((beta + np.sqrt(squares[at])) / alpha + l2))

    for _ in range(passes):
        for row in rng.permutation(len(rows)):
            at = rows[row]
            weights = weights_at(at)
            error = 1 / (1 + np.exp(-np.clip(bias + weights.sum(), -35, 35))) - labels[row]
            seen = squares[at]
            total[at] += error - (np.sqrt(seen + error ** 2) - np.sqrt(seen)) / alpha * weights
            squares[at] = seen + error ** 2
            bias_squares += error ** 2
            bias -= alpha * error / np.sqrt(bias_squares)
    return bias, weights_at(slice(None))


def learn_weights(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "toxic", most: int = TRAINING_ROWS) -> dict[int, float]:
    """Weights by place, the bias at -1, from at most ``most`` labelled documents chosen by hash.

    Rows with a null key or label are left out; a key with several labels
    counts as toxic if one says so.  Without labelled rows all weights are 0.
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()) \
        .groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label")) \
        .orderBy(F.xxhash64("key"), "key").limit(most)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .join(F.broadcast(chosen), "key").repartition(1)  # both sides of this step are bounded by ``most``

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, known, order = [], [], []
        for batch in batches:
            for first, stop in slices(batch.column("text"), FEATURE_BYTES):
                part = batch.slice(first, stop - first)
                doc, place = features(find_words(*flatten(part.column("text"))))
                pairs = distinct(doc * PLACES + place)
                bounds = np.searchsorted(pairs, np.arange(part.num_rows + 1) * PLACES)
                places = (pairs % PLACES).astype(np.int32)
                given += [places[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                known += part.column("label").to_pylist()
                order += part.column("key").to_pylist()
        if not given:
            return
        # What fewer documents hold says nothing about others; most word pairs stand in one only.
        holders = np.zeros(PLACES, np.uint8)
        for places in given:  # distinct within a document
            holders[places] = np.minimum(holders[places] + 1, LEAST_DOCUMENTS)
        common = holders == LEAST_DOCUMENTS
        used = np.flatnonzero(common)
        for i, places in enumerate(given):  # in place, as both lists would fill the memory
            given[i] = np.searchsorted(used, places[common[places]]).astype(np.int32)
        sort = sorted(range(len(order)), key=lambda i: (order[i], len(given[i])))  # as rows arrive in any order
        bias, weights = train_ftrl([given[i] for i in sort], np.array([known[i] for i in sort], float), len(used))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used[kept], -1)), pa.array(np.append(weights[kept], bias))], ["place", "weight"])

    return {r["place"]: r["weight"] for r in rows.mapInArrow(learn, "place bigint, weight double").collect()}


def score_toxicity(docs: DataFrame, weights: dict[int, float], text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add the probability, 0 to 1, that each whole text is toxic; null reads as the empty text.

    Other columns stay, except one already named ``into``, which is replaced.
    """
    places = np.array(sorted(p for p in weights if p >= 0), np.int64)
    model = docs.sparkSession.sparkContext.broadcast(
        (weights.get(-1, 0.0), places, np.array([weights[p] for p in places.tolist()], float)))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bias, places, values = model.value
        used = np.zeros(PLACES, bool)
        used[places] = True
        for texts in batches:
            column, scores = pa.array(texts, pa.string()), np.full(len(texts), bias)
            for first, stop in slices(column, FEATURE_BYTES):
                doc, place = features(find_words(*flatten(column.slice(first, stop - first))))
                held = np.flatnonzero(used[place])
                pairs = distinct(doc[held] * PLACES + place[held])
                scores[first:stop] += np.bincount(
                    pairs // PLACES, values[np.searchsorted(places, pairs % PLACES)], stop - first)
            yield pd.Series(1 / (1 + np.exp(-np.clip(scores, -35, 35))))

    return docs.withColumn(into, score(F.coalesce(F.col(text), F.lit(""))))
