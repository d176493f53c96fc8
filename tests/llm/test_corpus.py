"""Duplicates, passages, licences, toxicity, pages and vectors on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirelens.operators import components
from hirelens.operators.components import connected_components
from hirelens.llm import html_text, licenses, ngram_join, passages, toxicity
from hirelens.llm.exact_topk import exact_top_k
from hirelens.llm.learned_partitions import nearest_by_parts


def _prose(rng, count):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) + ("." if n % 9 == 8 else "") for n in range(count))


def test_near_duplicates_equal_brute_force(make_docs):
    rng = np.random.default_rng(2)
    texts = [None, "", "one two", "One, two!", "!!"]
    for size in (30, 60, 200):
        words = _prose(rng, size).split()
        for edits in (0, 0, 1, 2, 5):
            changed = list(words)
            for at in rng.integers(0, size, edits):
                changed[at] = "changed"
            texts.append(" ".join(changed))
    sets = [set(zip(*[(t or "").replace(".", "").lower().split()[i:] for i in range(5)])) for t in texts]
    found = {r.doc_id: r for r in ngram_join.near_duplicates(make_docs(texts)).collect()}
    assert len(found) == len(texts)
    for a in range(5, len(texts)):
        partners = [b for b in range(5, len(texts)) if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
        assert found[a].links == len(partners)
        assert all(found[b].class_id == found[a].class_id for b in partners)
    assert found[2].class_id == found[3].class_id == 2 and found[0].links == found[1].links == found[4].links == 0


def test_prefixes_shorten_until_the_target_recall(make_docs, monkeypatch):
    """Copies with one change of 300 meet at once; those near the threshold need a shorter prefix."""
    lengths = []
    below = ngram_join.texts_below_nodes
    monkeypatch.setattr(ngram_join, "texts_below_nodes", lambda texts, length: lengths.append(length) or below(texts, length))
    rng = np.random.default_rng(21)
    for changes, wanted in ((1, [7]), (6, [7, 6])):
        texts = []
        for _ in range(30):
            words = _prose(rng, 300).split()
            texts.append(" ".join(words))
            for at in range(20, 20 + 40 * changes, 40):
                words[at] = "changed"
            texts.append(" ".join(words))
        lengths.clear()
        found = ngram_join.near_duplicates(make_docs(texts)).collect()
        assert all((r.class_id, r.links) == (r.doc_id // 2 * 2, 1) for r in found)
        assert lengths == wanted


def test_texts_that_meet_without_being_similar(make_docs):
    """Texts with three quarters in common meet in the forest, but none is linked."""
    rng = np.random.default_rng(22)
    texts = []
    for _ in range(3):
        words = _prose(rng, 300).split()
        texts.append(" ".join(words))
        words[20:300:35] = ["changed"] * 8
        texts.append(" ".join(words))
    found = ngram_join.near_duplicates(make_docs(texts)).collect()
    assert sorted((r.doc_id, r.class_id, r.links) for r in found) == [(n, n, 0) for n in range(6)]


def test_repeated_passage_is_cut_from_later_documents(make_docs):
    rng = np.random.default_rng(4)
    passage = _prose(rng, 120)
    texts = [f"{_prose(rng, 40)} {passage} {_prose(rng, 40)}" for _ in range(3)] + [_prose(rng, 200), None, ""]
    docs = make_docs(texts)
    found = passages.repeated_passages(docs)
    assert {r.doc_id for r in found.collect()} == {0, 1, 2}
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert all(len(left[d]) < len(texts[d]) - len(passage) // 2 for d in (1, 2))
    assert [left[d] for d in (3, 4, 5)] == texts[3:]


def test_passages_inside_lines_are_cut_whole(make_docs):
    rng = np.random.default_rng(5)
    shared = [_prose(rng, size).replace(".", "") for size in range(51, 61)]
    pairs = [(_prose(rng, 43 + n), passage, _prose(rng, 37)) for n, passage in enumerate(shared * 2)]
    docs = make_docs([" ".join(parts) for parts in pairs])
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()}
    for n, (before, passage, after) in enumerate(pairs):
        assert left[n] == (f"{before} {passage} {after}" if n < 10 else f"{before} {after}")


def test_passage_of_short_lines_is_cut(make_docs):
    rng = np.random.default_rng(9)
    lines = "\n".join(_prose(rng, 5) for _ in range(20))
    alone = [(_prose(rng, 50), _prose(rng, 50)) for _ in range(2)]
    docs = make_docs([f"{before}\n{lines}\n{after}" for before, after in alone])
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()}
    assert lines in left[0] and left[1] == "\n".join(alone[1])


def test_words_between_repeated_parts_stay_unless_they_repeat(make_docs):
    rng = np.random.default_rng(12)
    top, end = _prose(rng, 24), _prose(rng, 24)
    names = ["Ann Alder", "Bob Birch", "Ann Alder"]  # made up for the test
    docs = make_docs([f"{top}\n{name}\n{end}" for name in names])
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()}
    assert (left[0], left[1].strip(), left[2]) == (f"{top}\n{names[0]}\n{end}", "Bob Birch", "")


def test_repeated_heading_between_changed_paragraphs_is_cut(make_docs):
    rng = np.random.default_rng(13)
    top, end = (_prose(rng, 80).replace(".", "").split() for _ in range(2))
    changed = [*top[:-4], "changed", *top[-3:]], [*end[:3], "changed", *end[4:]]
    docs = make_docs([f"{' '.join(a)}\n{heading}\n{' '.join(b)}"
                      for (a, b), heading in [((top, end), "Next part"), (changed, "Next part"), (changed, "Other one")]])
    found = passages.repeated_passages(docs)
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, found).collect()}
    assert "Next part" in left[0] and "Next part" not in left[1] and "Other one" in left[2]


def test_license_phrases_and_templates(make_docs):
    rows = licenses.find_licenses(make_docs([
        "Released under the MIT\nLicense.", "mit x license", None,
        "Redistribution and use in source or binary forms, with or without modification, are permitted.",
        "Software version 4.0 by Acme, licensed under a commercial agreement", "Licensed under CC BY 4.0."])).collect()
    rows = {r.doc_id: r for r in rows}
    assert (rows[4].labels, rows[4].score, rows[5].base_labels, rows[5].labels, rows[5].n_base) == ("", 0.0, "", "cc", 0)
    assert (rows[0].n_base, rows[0].first_word, rows[0].labels, rows[0].score) == (1, 3, "mit", 1.0)
    assert (rows[1].n_base, rows[1].first_word, rows[2].n_words) == (0, None, 0)
    assert (rows[3].base_labels, rows[3].labels) == ("", "bsd") and rows[3].score >= 0.8


def test_long_license_template_at_any_place(make_docs):
    rng = np.random.default_rng(14)
    template = _prose(rng, 100)
    texts = [f"{_prose(rng, before)} {template} {_prose(rng, 150)}" for before in (0, 8, 50, 99, 131)]
    rows = licenses.find_licenses(make_docs([*texts, _prose(rng, 300)]), templates={template: "own"}).collect()
    assert {r.doc_id: (r.labels, r.score) for r in rows} == {**{n: ("own", 1.0) for n in range(5)}, 5: ("", 0.0)}


def test_near_copy_goes_without_other_texts_of_its_id(spark):
    rng = np.random.default_rng(15)
    text, other = _prose(rng, 100), _prose(rng, 100)
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (2, other), (2, other)], "doc_id bigint, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, text), (2, other)]


def test_toxicity_on_held_out_documents(spark, make_docs):
    rng = np.random.default_rng(6)
    toxic = rng.random(900) < 0.3
    texts = [_prose(rng, 40) + (" badword" * 2 if t else "") for t in toxic] + [None, ""]
    labels = spark.createDataFrame([(n, int(t)) for n, t in enumerate(toxic) if n < 600] + [(None, 1), (3, None)],
                                   "doc_id bigint, toxic int")
    docs = make_docs(texts)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.learn_weights(docs, labels)).collect()}
    assert np.mean([(scores[n] >= 0.7) == toxic[n] for n in range(600, 900)]) > 0.98
    assert scores[900] == scores[901] < 0.7


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            "<article><h1>Head &amp; line</h1><p>First  paragraph\n of some words.<div class='ad'>Buy this</div>"
            "<p>Second 1 < 2.</p><form>Mail</form></article><div class=comments><p>I liked it very much</p></div>"
            "<footer>Foot</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>x</nav>")], "page_id int, html string")
    texts = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert texts == {1: "Head & line\nFirst paragraph of some words.\nSecond 1 < 2.", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("edge, text", [
    ("<ul><li>Salt</li><li>Two eggs</li></ul>", "Salt\nTwo eggs"),
    ("<table><tr><th>Year</th><td>2020</td></tr></table>", "Year\n2020"),
    ("<figure><img src=a.png><figcaption>A harbour</figcaption></figure>", "A harbour"),
    ("<p><a href=/more>Full report</a></p>", "Full report"),
    ("<p class='market share'>Shares rose.</p>", "Shares rose."),
    ("<div class=ad>Buy</div><p>End.</p>", "End."), ("<p class=ad>Buy</p><p>End.</p>", "End.")])
def test_articles_keep_their_edges(spark, edge, text):
    body = "<p>Some words of an article that goes on for a while.</p>"
    rest = "Some words of an article that goes on for a while."
    menu, foot = "<nav><ul><li><a href=/>Home</a></ul></nav><article>", "</article><footer>Foot</footer>"
    plain = [(n, f"{menu}{body * 20}{foot}") for n in range(2, 30)]
    pages = spark.createDataFrame([(0, menu + edge + body + foot), (1, menu + body + edge + foot), *plain],
                                  "page_id int, html string")
    texts = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert (texts[0], texts[1]) == (f"{text}\n{rest}", f"{rest}\n{text}")
    assert texts[2] == "\n".join([rest] * 20)


def test_best_region_equals_brute_force():
    rng = np.random.default_rng(21)
    scores = {"word": 0.5, "p": -0.7, "other": -1.3}
    for _ in range(200):
        items = [html_text.Item(str(rng.choice(["word", "p", "div"])), words=1) for _ in range(rng.integers(0, 15))]
        totals = np.append(0, np.cumsum([scores.get(i.kind, scores["other"]) for i in items]))
        first, stop = html_text.best_region(items, scores)
        best = max(totals[b] - totals[a] for a in range(len(totals)) for b in range(a, len(totals)))
        assert totals[stop] - totals[first] == pytest.approx(best)


def test_vector_searches(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(600, 8)).round(3)
    values[50:250] = values[50]  # a common vector
    rows = [(n, v.tolist()) for n, v in enumerate(values)] + [
        (600, None), (601, [float("nan")] * 8), (602, [None] * 8), (None, [1.0] * 8), (603, [0.0] * 8), (5, values[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = np.vstack([np.floor(256 * values), np.zeros((1, 8))]).astype(int)
    ids = np.append(np.arange(600), 603)
    found = exact_top_k(table, F.col("id") % 50 == 0, 5, scale=256).collect()
    expected = set()
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected |= {(q, n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    near = nearest_by_parts(table, F.col("id") % 20 == 0, 20).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = values @ values[q]
        hits += len({r.vec_id for r in near if r.query_id == q} & set([i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]))
    assert hits >= 0.9 * 20 * 30


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, i) for i in range(1001, 1300)]
    links = spark.createDataFrame(chain + star + star[:5] + [(2000, 2000)], "a bigint, b bigint").repartition(7)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1300)} | {2000: 2000}


def test_components_need_few_jobs_and_no_second_look_at_the_links(spark):
    """Spread over many partitions, links of a small graph are still read once and united in one task."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    links = spark.range(0, 300, 1, 40).selectExpr("id AS a", "id + 1 AS b").mapInArrow(counted, "a bigint, b bigint")
    groups = connected_components(links)
    assert groups.where("root = 0").count() == groups.count() == 301
    assert read.value == 300


def test_components_of_more_links_than_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr(components, "UNITED_LINKS", 10)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (200, 200)]
    links = spark.createDataFrame(links, "a bigint, b bigint").repartition(7)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(61)} | {100: 100, 101: 100, 200: 200}


@pytest.mark.parametrize("batch, frequent", [(10000, 1 << 16), (3, 1 << 16), (10000, 5)])
def test_copied_runs_equal_brute_force(spark, make_docs, monkeypatch, batch, frequent):
    """Runs of 20 words that two documents hold, around a phrase that all of them hold.

    Also in small batches, and with the phrase frequent enough to be spread over tasks.
    """
    monkeypatch.setattr(passages, "FREQUENT_PLACES", frequent)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    rng = np.random.default_rng(16)
    phrase = _prose(rng, 12).replace(".", "")
    shared = [f"{_prose(rng, 25)} {phrase} {_prose(rng, 25)}".replace(".", "") for _ in range(6)]
    texts = [f"{_prose(rng, 30 + n)} {shared[n % 6]} {_prose(rng, 30)}".replace(".", "") for n in range(18)]
    texts += [f"{_prose(rng, 30)} {phrase} {_prose(rng, 30)}".replace(".", "") for _ in range(12)]
    words = [t.split() for t in texts]
    holders = {}
    for n, own in enumerate(words):
        for at in range(len(own) - 19):
            holders.setdefault(tuple(own[at:at + 20]), []).append((n, at))
    want = {(n, at + k) for places in holders.values() for n, at in places if n != places[0][0] for k in range(20)}
    rows = make_docs(texts).selectExpr("doc_id AS key", "text", "xxhash64(doc_id, text) AS document")
    found = passages._copied_runs(rows).where("removed").collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.key, r.first_word + k) for r in found for k in range(r.words)} == want and len(want) > 600
    assert all(r.first_in < r.key for r in found)


@pytest.mark.parametrize("frequent", [1 << 16, 5])
def test_words_said_over_and_over_are_few_rows(spark, make_docs, monkeypatch, frequent):
    """Texts with a few words hundreds of times in a row lose the copied ones, by rows that do not grow with them."""
    monkeypatch.setattr(passages, "FREQUENT_PLACES", frequent)
    rng = np.random.default_rng(23)
    for size in (1, 2, 7, 13):
        said = _prose(rng, size).replace(".", "")
        counts = {}
        for times in (60, 600):
            texts = [f"{_prose(rng, 30)} {' '.join([said] * times)} {_prose(rng, 30)}" for _ in range(4)]
            rows = make_docs(texts).selectExpr("doc_id AS key", "text", "xxhash64(doc_id, text) AS document")
            found = passages._copied_runs(rows).collect()
            covered = {(r.key, r.first_word + k) for r in found if r.removed for k in range(r.words)}
            assert covered == {(n, 30 + k) for n in (1, 2, 3) for k in range(size * times)}
            counts[times] = len(found)
        assert counts[600] <= 1.5 * counts[60]


def test_copied_runs_do_not_depend_on_batches(spark, make_docs):
    """Repeats within the first document are found, and each place is given once, however rows are batched."""
    rng = np.random.default_rng(24)
    phrase, around = _prose(rng, 12).replace(".", ""), [_prose(rng, 15).replace(".", "") for _ in range(8)]
    texts = [" ".join(f"{phrase} {around[n % 8]} {_prose(rng, 40)}" for n in range(4))]
    texts[0] += "".join(f" {_prose(rng, 40)} {phrase} {around[0]}" for _ in range(6))
    texts += [f"{_prose(rng, 30)} {around[n % 8]} {phrase} {around[(n + n // 8) % 8]} {_prose(rng, 30)}" for n in range(40)]
    rows = make_docs(texts).selectExpr("doc_id AS key", "text", "xxhash64(doc_id, text) AS document").coalesce(1)
    words, removed = [], []
    for batch in (10000, 3):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
        found = passages._copied_runs(rows).collect()
        words.append({(r.key, r.removed, r.first_word + k) for r in found for k in range(r.words)})
        removed.append(sorted((r.key, r.first_word, r.words, r.class_id) for r in found if r.removed))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert words[0] == words[1] and removed[0] == removed[1]


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    rng = np.random.default_rng(22)
    passage = _prose(rng, 70)
    texts = [_prose(rng, 60), None, "", f"{_prose(rng, 40)}\n{passage}", f"{_prose(rng, 40)}\n{passage}"]
    names = ["row key", "Toxicity Score", "document key", "document spans", "class_id", "links"]
    schema = "doc_id bigint, text string, n_chars bigint, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(n, t, len(t or ""), *[f"{c} {n}" for c in names]) for n, t in enumerate(texts)], schema)
    spark.createDataFrame([(0, 0), (3, 0)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, step in corpus_pipeline.STAGES[:-1]:
        left = step(spark, docs, str(tmp_path))
        assert left.columns == docs.columns, name
        rows = {r.doc_id: r for r in left.collect()}
        assert len(rows) == 5 and all(tuple(r)[3:] == tuple(f"{c} {n}" for c in names) for n, r in rows.items()), name
        assert left.where("text IS NULL").count() == 1
    assert passage in rows[3].text and passage not in rows[4].text
