"""Chat examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its reply is trained on.  A conversation that does not end
with an assistant turn gets one more example without a trained part, so the
examples hold every turn; trainers skip it.

A turn is written as start marker, role, role end marker, text, end marker.
Where a text or role holds a marker, a backslash goes in after the marker's
first character, and one more where backslashes stand there already, so that
texts come back exactly.

All steps are built-in Spark SQL.  An example holds its conversation so far, so
one conversation has to fit a row; examples of a conversation grow with the
square of its turns, as the method asks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers around a turn's role and text.

    Markers have two or more characters, the first of which must not stand
    elsewhere in any marker, and no backslash or dollar sign.
    """

    start: str = "[INST]"
    role_end: str = "[/INST]"
    end: str = "</s>"

    def __post_init__(self):
        rest = "".join(m[1:] for m in self.markers)
        if min(map(len, self.markers)) < 2 or any(m[0] in rest for m in self.markers) or set("\\$") & set("".join(self.markers)):
            raise ValueError("markers need two characters, the first of their own, and no backslash or dollar sign")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.start, self.role_end, self.end

    def escape(self, text: Column) -> Column:
        for m in self.markers:
            text = F.regexp_replace(text, rf"{re.escape(m[0])}(\\*){re.escape(m[1:])}", rf"{m[0]}\\$1{m[1:]}")
        return text

    def unescape(self, text: Column) -> Column:
        for m in self.markers:
            text = F.regexp_replace(text, rf"{re.escape(m[0])}\\(\\*){re.escape(m[1:])}", f"{m[0]}$1{m[1:]}")
        return text

    def turns(self, formatted: Column) -> Column:
        """The (role, text) turns of a formatted example."""
        pieces = F.split(formatted, re.escape(self.end))
        parts = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.split(p, re.escape(self.role_end)))
        return F.transform(parts, lambda p: F.struct(
            self.unescape(F.substring(p[0], len(self.start) + 1, 2 ** 31 - 1)).alias("role"),
            self.unescape(p[1]).alias("text")))

    def trained_text(self, formatted: Column, loss_start: Column, loss_length: Column) -> Column:
        """The reply under an example's loss mask."""
        return self.unescape(F.substring(formatted, loss_start + 1, loss_length))


def chat_examples(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Training examples of conversations (conv_id, turn, role, text).

    Returns conv_id, ``example`` (its last turn's place, from 1), ``formatted``,
    ``loss_start`` and ``loss_length`` (the trained span in code points) and
    ``complete`` (true for the example that holds the whole conversation).

    Turns go by number, those without one last; equal numbers go by role and
    text, and repeated rows stay.  Null roles and texts are empty, and other
    columns are ignored.  An empty table gives no examples.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    head = F.concat(F.lit(template.start), template.escape(F.col("role")), F.lit(template.role_end))
    body = template.escape(F.col("text"))
    reply = F.col("role") == "assistant"
    before = F.collect_list("written").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumns({"written": F.concat(head, body, F.lit(template.end)), "head_length": F.char_length(head),
                          "body_length": F.char_length(body)})
            .withColumns({"example": F.row_number().over(order), "before": before,
                          "complete": F.lead(F.lit(True)).over(order).isNull()})
            .where(reply | F.col("complete"))
            .withColumn("context", F.array_join("before", ""))
            .select("conv_id", "example", F.concat("context", "written").alias("formatted"),
                    (F.char_length("context") + F.col("head_length")).alias("loss_start"),
                    F.when(reply, F.col("body_length")).otherwise(0).alias("loss_length"), "complete"))


def chat_digests(examples: DataFrame, template: Template = Template()) -> DataFrame:
    """What the examples of each conversation hold, as digests, to compare them with their source.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each
    followed by a line break), loss_chars, loss_sha256 (all trained text in
    order) and formatted_chars (code points of all examples).
    """
    turns = template.turns(F.col("formatted"))
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = template.trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length"))
    loss = F.array_join(F.transform(F.array_sort("trained"), lambda t: t["text"]), "")
    return (examples.select(
                "conv_id", F.when(F.col("complete"), F.struct(F.size(turns).alias("n"), F.sha2(lines, 256).alias("sha")))
                .alias("turns"),
                F.struct("example", trained.alias("text")).alias("trained"), F.char_length("formatted").alias("chars"))
            .groupBy("conv_id")
            .agg(F.max("turns").alias("turns"), F.collect_list("trained").alias("trained"), F.sum("chars").alias("chars"))
            .select("conv_id", F.col("turns.n").cast("bigint").alias("n_turns"), F.col("turns.sha").alias("turns_sha256"),
                    F.char_length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                    F.col("chars").alias("formatted_chars")))
