"""Label cleaning, counting, frequency filtering, encoding and balancing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textcrate.functions.keys import order_key
from textcrate.operators.ranking import (BUCKET_BITS, assign_segments, byte_prefix_bucket, ceil_share,
                                         global_rank, hash_bucket)
from textcrate.session import materialize

# Origins kept for the genre task.
GENRE_ORIGINS = ("American", "British")
# Genre values that mean "no genre".
GENRE_SENTINELS = ("unknown",)
# Whole-value genre synonyms merged before labels are counted.
GENRE_SYNONYMS = {"sci-fi": "science fiction", "romantic comedy": "romance"}


def filter_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose ``col`` is exactly one of ``values`` (case-sensitive).
    An ``In`` filter reaches the Parquet scan."""
    return df.where(F.col(col).isin(list(values)))


def drop_missing(df: DataFrame, col: str, sentinels: Iterable[str]) -> DataFrame:
    """Drop nulls and exact, case-sensitive sentinel values."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(sentinels)))


def merge_labels(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by their synonym target; others pass unchanged."""
    out = c
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def class_counts(df: DataFrame, col: str, share: bool = False) -> DataFrame:
    """Rows per non-null label, with the label's share of all counted rows.

    The total is a scalar subquery over the label counts, so the label
    table is never gathered into one partition; the label-sized counts are
    materialised first so the source is aggregated once, not per branch."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    if share:
        counts = materialize(counts)
        counts = counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())
    return counts


def label_dictionary(counts: DataFrame, col: str = "label", id_col: str = "label_id") -> DataFrame:
    """Number labels densely from 0 in ascending binary (UTF-8 byte) order.

    The input is one row per label. Labels are ranked bucket by bucket (by
    first byte), so even a long tail of labels is never sorted in one task.
    """
    ranked = global_rank(counts, [F.col(col).cast("binary")], byte_prefix_bucket(col), rank_col="_rank")
    return ranked.withColumn(id_col, (F.col("_rank") - 1).cast("int")).drop("_rank")


def encode_labels(df: DataFrame, dictionary: DataFrame, col: str = "label") -> DataFrame:
    """Attach ``label_id`` from the dictionary. Adaptive execution broadcasts
    the dictionary once its measured size is known to be small."""
    return df.join(dictionary.select(col, "label_id"), col)


def decode_labels(df: DataFrame, dictionary: DataFrame, id_col: str = "prediction",
                  out_col: str = "label") -> DataFrame:
    """Map predicted ids back to label names."""
    d = dictionary.select(F.col("label_id").alias(id_col), F.col("label").alias(out_col))
    return df.join(d, id_col, "left")


def cap_per_class(df: DataFrame, col: str, cap: int, id_col: str, seed: int,
                  salt: str = "cap") -> DataFrame:
    """Keep ``min(cap, n)`` uniformly random rows of each label.

    The choice is the ``cap`` smallest hash keys per label. Buckets of keys
    wholly below or above the cut are kept or dropped without sorting.
    """
    key = order_key(salt, seed, id_col)
    keyed = df.withColumn("_key", key)

    def segment(rank: Column, total: Column) -> Column:
        return F.when(rank <= cap, "keep").otherwise("drop")

    out = assign_segments(keyed, ["_key", id_col], hash_bucket("_key", BUCKET_BITS), segment,
                          "_keep", groups=[col])
    return out.where(F.col("_keep") == "keep").drop("_keep", "_key")


def stratified_quota(counts: DataFrame, col: str, test: float = 0.2) -> DataFrame:
    """Per-label test quota: floor of each share, leftovers of the
    ``ceil(test N)`` total to the largest remainders, ties by label bytes.

    Totals come from a scalar subquery, and the remainder order is an
    exact rank bucketed by (remainder, first label byte), so no step gathers
    the label table into one partition."""
    from fractions import Fraction

    f = Fraction(test).limit_denominator(10 ** 6)
    scaled = F.col("n") * F.lit(f.numerator)
    base = F.floor(scaled / F.lit(f.denominator)).cast("long")
    rem = (scaled - base * F.lit(f.denominator)).cast("long")
    q = counts.withColumn("_base", base).withColumn("_rem", rem)
    extra = q.agg(ceil_share(F.sum("n"), test) - F.sum("_base")).scalar()
    bucket = (F.lit(f.denominator - 1) - F.col("_rem")) * F.lit(256) + byte_prefix_bucket(col)
    ranked = global_rank(q.withColumn("_extra", extra), [F.desc("_rem"), F.col(col).cast("binary")],
                         bucket, rank_col="_pos")
    return ranked.select(col, (F.col("_base") + F.when(F.col("_pos") <= F.col("_extra"), 1).otherwise(0))
                         .cast("long").alias("quota"))


def stratified_split(df: DataFrame, col: str, id_col: str, seed: int = 42,
                     test: float = 0.2, salt: str = "test") -> DataFrame:
    """Add ``split`` (train/test): ``ceil(test N)`` rows to test with each
    label's count the floor of its share or one more."""
    quota = stratified_quota(materialize(class_counts(df, col)), col, test)
    keyed = df.withColumn("_key", order_key(salt, seed, id_col))

    def segment(rank: Column, total: Column) -> Column:
        return F.when(rank <= F.col("quota"), "test").otherwise("train")

    out = assign_segments(keyed, ["_key", id_col], hash_bucket("_key", BUCKET_BITS), segment,
                          "split", groups=[col], group_info=quota)
    return out.drop("_key")
