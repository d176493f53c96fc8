"""Chat examples: what each holds, and exact round trips of texts full of control strings.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hirelens.llm.chat import Template, chat_digests, chat_examples

SCHEMA = "conv_id bigint, turn bigint, role string, text string, example string"


def _turns(spark, *rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def test_each_reply_is_trained_once_with_all_before_as_context(spark):
    rows = chat_examples(_turns(spark, (1, 2, "user", "more"), (1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
                                (1, 3, "assistant", ""), (2, 0, "user", "alone"))).orderBy("conv_id", "example").collect()
    first = "[INST]user[/INST]hi</s>[INST]assistant[/INST]hello</s>"
    assert [(r.conv_id, r.formatted, r.complete) for r in rows] == [
        (1, first, False), (1, first + "[INST]user[/INST]more</s>[INST]assistant[/INST]</s>", True),
        (2, "[INST]user[/INST]alone</s>", True)]
    assert [r.formatted[r.loss_start:r.loss_start + r.loss_length] for r in rows] == ["hello", "", ""]


def test_texts_full_of_control_strings_come_back(spark):
    rng = random.Random(5)
    pieces = ["</s>", "<\\/s>", "[INST]", "[/INST]", "[\\", "\\", "[", "<", "/INST]", "$1", "\n", "é🙂", "INST]", "/s>"]
    turns = [(c, n, rng.choice(["user", "assistant", "[INST]", None]), "".join(rng.choices(pieces, k=rng.randrange(9))))
             for c in range(30) for n in range(rng.randrange(1, 9))]
    got = {r.conv_id: r for r in chat_digests(chat_examples(_turns(spark, *turns))).collect()}
    for conv in range(30):
        mine = [(role or "", text) for c, _, role, text in turns if c == conv]
        trained = "".join(text for role, text in mine if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in mine)
        assert tuple(got[conv])[1:5] == (len(mine), hashlib.sha256(said.encode()).hexdigest(), len(trained),
                                         hashlib.sha256(trained.encode()).hexdigest())


def test_odd_rows(spark):
    assert chat_examples(_turns(spark)).count() == 0
    rows = [(1, None, "assistant", None), (1, 0, "user", "x" * 500000), (1, 0, "user", "x" * 500000), (1, None, None, "b")]
    row = chat_digests(chat_examples(_turns(spark, *rows))).first()
    assert (row.n_turns, row.loss_chars) == (4, 0)


def test_other_templates(spark):
    template = Template("<turn>", "{of}", "[end]")
    examples = chat_examples(_turns(spark, (1, 0, "assistant", "a[end]<turn>b{of}")), template)
    row = examples.select(template.turns(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [("assistant", "a[end]<turn>b{of}")]
    with pytest.raises(ValueError):
        Template("<|", "|>", "~~")


def test_plan_has_no_python(spark):
    plan = chat_digests(chat_examples(_turns(spark, (1, 0, "user", "a"))))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
    assert plan.count("Exchange") == 1  # by conversation, once
