"""Preference pairs as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.tables import let

START, END = "<|im_start|>", "<|im_end|>"


def _turns(rows: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order; rows that repeat a turn count once."""
    broken = lambda x: F.regexp_replace(x, r"<\|im_(start|end)\|>", "<| im_$1 |>")
    turn = F.struct("turn", broken(F.coalesce("role", F.lit("user"))).alias("role"), broken(F.coalesce("text", F.lit(""))).alias("text"))
    turns = F.sort_array(F.collect_set(turn))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.transform(turns, lambda x: F.struct(x["role"], x["text"])).alias(name))


def _common(left: Column, right: Column) -> Column:
    """Number of leading turns that are the same on both sides."""
    size = F.least(F.size(left), F.size(right))
    differ = F.zip_with(F.slice(left, 1, size), F.slice(right, 1, size), lambda x, y: x != y)
    first = F.array_position(differ, True)
    return F.when(first > 0, first.cast("int") - 1).otherwise(size)


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"), turn["text"], F.lit(END + "\n"))


def _spans(turns: Column) -> Column:
    """Character ranges ``[start, end)`` of what assistants say, end marks included, in the rendered turns."""
    ends = F.transform(turns, lambda x, i: F.aggregate(F.slice(turns, 1, i + 1), F.lit(0), lambda n, y: n + F.length(_rendered(y))))
    spans = F.zip_with(turns, ends, lambda x, end: F.struct(x["role"].alias("role"), (end - 1 - F.length(x["text"]) - len(END)).alias("start"), (end - 1).alias("end")))
    return F.transform(F.filter(spans, lambda x: x["role"] == "assistant"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pairs of conversations with the same ``conv_id``, ready for preference training.

    Both tables hold a row per turn: ``conv_id``, ``turn``, ``role``, ``text``.
    The longest common run of leading turns is rendered once, as ``prompt``;
    ``chosen`` and ``rejected`` are the turns after it. ``chosen_spans`` and
    ``rejected_spans`` are the character ranges of the completions that count
    for the loss: assistants' words and end marks. ``n_shared`` is the number
    of turns in the prompt.

    A null role is a user's, a null text is empty, a null turn number comes
    first, and turns with the same number are ordered by role and text. End
    and start marks inside a text are broken up. Equal conversations have
    empty completions. Conversations on one side only, and rows without
    ``conv_id``, are left out; an empty table gives an empty one.
    """
    both = _turns(chosen, "good").join(_turns(rejected, "bad"), "conv_id")
    both = both.withColumn("n_shared", _common(F.col("good"), F.col("bad")))
    rest = lambda name: F.slice(F.col(name), F.col("n_shared") + 1, F.size(name))
    text = lambda turns: F.array_join(F.transform(turns, _rendered), "")
    return both.select(
        "conv_id",
        "n_shared",
        text(F.slice("good", F.lit(1), F.col("n_shared"))).alias("prompt"),
        text(rest("good")).alias("chosen"),
        let(rest("good"), _spans).alias("chosen_spans"),
        text(rest("bad")).alias("rejected"),
        let(rest("bad"), _spans).alias("rejected_spans"),
    )
