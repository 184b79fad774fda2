"""Chat logs: drop snapshots that a longer log continues, render the rest.

Chat systems often log a conversation again after every turn. Each turn gets a
hash that depends on its place, speaker and text; combining them in order
gives a hash for every beginning of a conversation. A conversation whose whole
hash is the beginning of a longer one is a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcrate.llm.common import load
from textcrate.session import materialize

ORDER = ("turn", "speaker", "text_key")


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with a conversation id, with ``speaker`` and ``body`` free of nulls."""
    body = F.coalesce("text", F.lit(""))
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), body.alias("body"),
        F.xxhash64(body, F.lit(1)).alias("text_key"), F.xxhash64(F.lit(2), body).alias("text_key2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids (``conv_id``) and ``n_turns`` of the conversations in ``turns``
    (conv_id, turn, role, text) that no other continues. Of equal
    conversations the smallest id stays. Turns are ordered by ``turn``, ties
    by role and text; a verbatim repeat of a turn counts once. Rows without a
    conversation id belong to none and are left out."""
    rows = _turns(turns).drop("body").distinct()
    own = Window.partitionBy("conv_id")
    in_order = own.orderBy(*ORDER)
    placed = rows.withColumn("place", F.row_number().over(in_order))
    marks = [F.xxhash64("place", "speaker", *pair) for pair in (("text_key", "text_key2"), ("text_key2", "text_key"))]
    prefixes = materialize(
        placed.select("conv_id", "place", *(F.bit_xor(m).over(in_order).alias(f"hash{k}") for k, m in enumerate(marks)),
                      (F.lead("place").over(in_order).isNull()).alias("whole")))
    key = ["place", "hash0", "hash1"]
    whole = prefixes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    return (whole.join(prefixes.where("NOT whole").select(*key).distinct(), key, "left_anti")
            .select("conv_id", F.col("place").alias("n_turns")))


def render(speaker: Column, body: Column) -> Column:
    """One turn as ``<|im_start|>role``, the text, ``<|im_end|>``. The start of
    such a marker inside a text is broken up with a space."""
    plain = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), plain(speaker), F.lit("\n"), plain(body), F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, ``n_turns`` and ``chat``, its
    turns rendered in order. A null role reads ``unknown``, a null text is
    empty. One conversation must fit in a task, as it ends up in one string."""
    lines = (_turns(turns).join(maximal_conversations(turns), "conv_id")
             .groupBy("conv_id", "n_turns")
             .agg(F.array_sort(F.collect_set(F.struct(*ORDER, render(F.col("speaker"), F.col("body")).alias("line"))))
                  .alias("lines")))
    return lines.select("conv_id", "n_turns", F.array_join("lines.line", "").alias("chat"))


def render_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged conversation that no longer one repeats, ready for training."""
    return format_conversations(load(spark, base_dir, "conversations"))
