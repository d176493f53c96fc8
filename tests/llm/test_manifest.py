"""The Merkle manifest against a plain tree, also with blocks so small that trees span several."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hirelens.llm import manifest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and each leaf's (left, right) siblings per level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for leaf, place in enumerate(places):
            run, slot = runs[place // 3], place % 3
            paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            places[leaf] = place // 3
        nodes = [_hash(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [6, 1])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    sizes = {None: 2, "": 1, "a": 28, "b": 9, "é": 4}
    rows = [(n * 7 % 100 + 100 * i, source, "x" * (n % 3), "more") for i, (source, size) in enumerate(sizes.items())
            for n in range(size)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, digest string")
    got = {r.doc_id: r for r in manifest.merkle_manifest(
        docs, manifest.row_digest(F.col("doc_id"), F.col("text")), "digest").collect()}
    assert len(got) == len(rows)
    subroots, paths = [], {}
    for source in sizes:
        mine = sorted(r for r in rows if r[1] == source)
        top, siblings = _tree([_hash(f"{len(str(d))}:{d}", f"{len(t)}:{t}") for d, _, t, _ in mine])
        subroots.append(top)
        paths |= {r[0]: (len(subroots) - 1, path) for r, path in zip(mine, siblings)}
    root, upper = _tree(subroots)
    for doc_id, (source, path) in paths.items():
        row = got[doc_id]
        assert (row.subroot, row.root, row.digest) == (subroots[source], root, "more")
        assert [tuple(s) for s in row.path] == path + upper[source]


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.createDataFrame([(n, "s", "one\ntwo") for n in range(5)], "doc_id bigint, source string, text string")
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    found = manifest.folded_root(manifest.row_digest(F.col("doc_id"), F.col("copy")), F.col("path"))
    rows = manifest.merkle_manifest(docs.withColumn("copy", F.when(F.col("doc_id") == 3, "onetwo").otherwise(F.col("text"))),
                                    leaf, "copy").select("doc_id", (found == F.col("root")).alias("same")).collect()
    assert {r.doc_id: r.same for r in rows} == {0: True, 1: True, 2: True, 3: False, 4: True}


def test_odd_rows(spark):
    digest = manifest.row_digest(F.col("doc_id"), F.col("text"))
    schema = "doc_id bigint, source string, text string"
    assert manifest.merkle_manifest(spark.createDataFrame([], schema), digest).count() == 0
    single = manifest.merkle_manifest(spark.createDataFrame([(1, None, None)], schema), digest).first()
    assert single.leaf == single.subroot == single.root == _hash("1:1", "-") and single.path == []
    repeated = [(1, "s", "a"), (1, "s", "a"), (None, "s", "x" * 300000)]
    assert manifest.merkle_manifest(spark.createDataFrame(repeated, schema), digest).count() == 3
