"""Tokens, counts, vocabularies and fixed-length id sequences.

Tokenising and normalising are JVM regular expressions. Counting is a
partial-plus-final aggregate. Vocabulary ids follow first occurrence and are
assigned by a bucketed exact rank, so no single task sorts the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textcrate.functions import text as X
from textcrate.operators.ranking import global_rank
from textcrate.session import materialize

PAD, UNK = "", "UNK"
RANK_BUCKETS = 1024


def token_rows(df: DataFrame, text_col: str, id_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``id_col``, 0-based ``position``, ``token``."""
    return df.select(id_col, *keep, F.posexplode(X.tokens(F.col(text_col))).alias("position", "token"))


def token_counts(tokens: DataFrame, id_col: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per token (and group): occurrences ``n``, distinct ids ``docs`` and the
    smallest (id, position) occurrence."""
    agg = tokens.groupBy(*groups, "token").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(id_col).alias("docs"),
        F.min(F.struct(F.col(id_col).alias("i"), F.col("position").alias("p"))).alias("_first"))
    return agg.select(*groups, "token", "n", "docs", F.col("_first.i").alias(f"first_{id_col}"),
                      F.col("_first.p").cast("int").alias("first_position"))


def text_token_counts(df: DataFrame, text_col: str, id_col: str, groups: Sequence[str] = ()) -> DataFrame:
    """:func:`token_counts` of the texts of ``df``, whose ids must be unique.

    Each text marks the first place of every token itself, so that tasks hold one
    small entry per token and never sort or keep the occurrences."""
    word = F.transform(X.tokens(F.col(text_col)), lambda t, i: F.struct(t.alias("token"), i.alias("position")))
    placed = df.select(id_col, *groups, F.sort_array(word).alias("_placed"))
    marked = F.transform("_placed", lambda s, i: F.struct(
        s["token"].alias("token"), s["position"].alias("position"),
        ((i == 0) | (F.get("_placed", i - 1)["token"] != s["token"])).alias("new")))
    first_in = F.when(F.col("new"), F.col(id_col))
    return placed.select(id_col, *groups, F.inline(marked)).groupBy(*groups, "token").agg(
        F.count(F.lit(1)).alias("n"), F.count(first_in).alias("docs"), F.min(id_col).alias(f"first_{id_col}"),
        F.min_by("position", first_in).cast("int").alias("first_position"))


def quantile_bucket(df: DataFrame, col: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``_qb``, a bucket non-decreasing in ``col``, from approximate
    quantiles (one array of split points, a scalar subquery). A value is first
    compared with every 32nd split point, then with those in between."""
    qs = [i / buckets for i in range(1, buckets)]
    splits = df.agg(F.percentile_approx(col, qs, 10 * buckets)).scalar()

    def below(points: Column) -> Column:
        return F.size(F.filter(points, lambda s: s < F.col(col)))

    return (df.withColumn("_splits", splits)
            .withColumn("_coarse", 32 * below(F.filter("_splits", lambda _, i: i % 32 == 31)))
            .withColumn("_qb", F.col("_coarse") + below(F.slice("_splits", F.col("_coarse") + 1, F.lit(32))))
            .drop("_splits", "_coarse"))


def build_vocabulary(counts: DataFrame, id_col: str, min_count: int = 3,
                     groups: Sequence[str] = ()) -> DataFrame:
    """``''`` is 0 and ``UNK`` 1 (``n`` null); tokens with ``n >= min_count``
    are numbered from 2 in first-occurrence order, per group."""
    g = list(groups)
    first = f"first_{id_col}"
    kept = quantile_bucket(materialize(
        counts.where(F.col("n") >= min_count).select(*g, "token", "n", first, "first_position")), first)
    ranked = global_rank(kept, [first, "first_position"], F.col("_qb"), g, "_rank").drop("_qb")
    words = ranked.select(*g, "token", (F.col("_rank") + 1).cast("int").alias("token_id"), "n")
    reserved = reserved_rows(words.sparkSession).withColumn("n", F.lit(None).cast("long"))
    if g:
        reserved = counts.select(*g).distinct().select(*g, F.inline(F.array(
            F.struct(F.lit(PAD).alias("token"), F.lit(0).alias("token_id"), F.lit(None).cast("long").alias("n")),
            F.struct(F.lit(UNK).alias("token"), F.lit(1).alias("token_id"), F.lit(None).cast("long").alias("n")))))
    return words.unionByName(reserved)


def reserved_rows(spark: SparkSession) -> DataFrame:
    """The padding and unknown-token entries that every vocabulary starts with."""
    return spark.createDataFrame([(PAD, 0), (UNK, 1)], "token string, token_id int")


def encode_sequences(df: DataFrame, text_col: str, id_col: str, vocab: DataFrame, n: int = 200,
                     groups: Sequence[str] = (), pad: bool = True) -> DataFrame:
    """``token_ids``: ids of the first ``n`` tokens (unknown tokens 1), padded
    with 0 to ``n`` when ``pad``; ``length = min(n, tokens)``. Rows without
    tokens keep an all-zero sequence of length 0.

    Only the first ``n`` tokens of a text are looked up. The vocabulary join is
    left to AQE: broadcast when the vocabulary is small, a skew-split
    sort-merge join otherwise.
    """
    g = list(groups)
    toks = F.slice(X.tokens(F.col(text_col)), 1, n)
    exploded = df.select(id_col, *g, F.posexplode_outer(toks).alias("position", "token"))
    v = vocab.where(F.col("token_id") >= 2).select(*g, "token", "token_id")
    looked = exploded.join(v, [*g, "token"], "left")
    item = F.when(F.col("position").isNotNull(),
                  F.struct(F.col("position").alias("p"), F.coalesce("token_id", F.lit(1)).alias("t")))
    grouped = looked.groupBy(id_col, *g).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    ids = F.transform("_items", lambda s: s["t"].cast("int"))
    out = grouped.select(id_col, *g, ids.alias("token_ids"), F.size("_items").cast("int").alias("length"))
    if pad:
        out = out.withColumn("token_ids", pad_truncate(F.col("token_ids"), n))
    return out


def pad_truncate(ids: Column, n: int) -> Column:
    """First ``n`` ids, right-padded with 0 to exactly ``n``."""
    head = F.slice(ids, 1, n)
    return F.concat(head, F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.lit(n) - F.size(head))).cast(
        T.ArrayType(T.IntegerType())))


def pad_to_batch_max(df: DataFrame, batch_col: str, ids_col: str = "token_ids") -> DataFrame:
    """Right-pad each id list with 0 to the longest list of its batch. The
    window holds one batch (a few dozen rows), never a whole table."""
    longest = F.max(F.size(ids_col)).over(Window.partitionBy(batch_col))
    pad = F.array_repeat(F.lit(0), longest - F.size(ids_col)).cast(T.ArrayType(T.IntegerType()))
    return df.withColumn(ids_col, F.concat(F.col(ids_col), pad))
