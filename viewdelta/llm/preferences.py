"""Renders pairs of conversations, one preferred to the other, for preference training.

Both conversations share their first turns. The longest common run of turns is rendered once as the
prompt; what follows it becomes two completions in which only the assistant's turns are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def plain(words: Column) -> Column:
    """``words`` with a space inside the marks of any turn marker, so that it can't begin or end a turn."""
    return F.regexp_replace(words, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def render(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), plain(F.coalesce(turn["role"], F.lit("user"))), F.lit("\n"),
                    plain(F.coalesce(turn["text"], F.lit(""))), F.lit(CLOSE + "\n"))


def format_preferences(turns: DataFrame, pair: str = "pair_id", chosen: str = "chosen", turn: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """``pair``, ``n_prompt_turns``, ``prompt``, ``chosen`` and ``rejected``, one row per pair.

    ``turns`` has a row for each turn of both conversations; its boolean ``chosen`` tells them
    apart. A completion is a list of ``(text, trained)``, where ``trained`` marks the assistant's
    turns. Turns that repeat count once; rows without a turn number come first, in order of role
    and text. A null role counts as the user's, a null text as empty. Turn markers within a text are
    changed (see :func:`plain`). Equal conversations are all
    prompt, and a pair with one side missing has that completion empty. Rows without a pair or
    side are left out. A pair is one row, so its conversations must fit into one.
    """
    side = lambda wanted: F.array_sort(F.array_distinct(F.collect_list(F.when(
        F.col(chosen) == F.lit(wanted), F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))))
    pairs = turns.where(F.col(pair).isNotNull() & F.col(chosen).isNotNull()).groupBy(F.col(pair).alias("_pair")).agg(
        side(True).alias("_yes"), side(False).alias("_no"))
    same = F.zip_with("_yes", "_no", lambda a, b: F.coalesce(render(a) == render(b), F.lit(False)))
    pairs = pairs.withColumn("_same", F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)).cast("int") - 1)
    completion = lambda c: F.transform(F.slice(c, F.col("_same") + 1, F.greatest(F.size(c), F.lit(1))), lambda t: F.struct(
        render(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")))
    return pairs.select(
        F.col("_pair").alias(pair), F.col("_same").alias("n_prompt_turns"),
        F.array_join(F.transform(F.slice("_yes", 1, F.col("_same")), render), "").alias("prompt"),
        completion("_yes").alias("chosen"), completion("_no").alias("rejected"))
