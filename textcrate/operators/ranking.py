"""Exact ranks and exact-size random cuts without a single-partition sort.

Rows carry an order key whose high bits name a bucket. Per-bucket counts are a
small table (at most ``2**bits`` rows per group); a running sum over it gives
each bucket's offset, and a row's rank is its bucket offset plus its
``row_number`` inside the bucket. Each bucket is sorted by its own task, so no
task ever holds more than about ``rows / 2**bits`` rows of one group.

For cuts (splits, caps), only the few buckets that straddle a cut point need a
rank at all: every other bucket lies wholly inside one segment and is labelled
by a join with the small bucket table, without moving its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textcrate.operators.scalars import with_scalars

BUCKET_BITS = 12


def hash_bucket(key: Column | str, bits: int = BUCKET_BITS) -> Column:
    """Bucket of a uniform signed 64-bit key; monotone in the key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.shiftright(k, 64 - bits)


def byte_prefix_bucket(c: Column | str) -> Column:
    """Bucket of a string by its first UTF-8 byte (0 for the empty string);
    non-decreasing in the string's binary order, with at most 256 values."""
    col = F.col(c) if isinstance(c, str) else c
    first = F.conv(F.hex(F.substring(col.cast("binary"), 1, 1)), 16, 10).cast("long")
    return F.coalesce(first, F.lit(0).cast("long"))


def _bucket_table(df: DataFrame, groups: list[str], group_info: DataFrame | None) -> DataFrame:
    counts = df.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    table = (counts
             .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"))
             .withColumn("_total", F.sum("_n").over(whole).cast("long")))
    if group_info is not None:
        table = table.join(group_info, groups) if groups else with_scalars(table, group_info)
    return table


def global_rank(df: DataFrame, order: Sequence[Column | str], bucket: Column,
                groups: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the exact 1-based rank of each row by ``order``
    within ``groups``. ``bucket`` must be non-decreasing in ``order``."""
    g = list(groups)
    b = df.withColumn("_bucket", bucket)
    table = _bucket_table(b, g, None).select(*g, "_bucket", "_offset")
    w = Window.partitionBy(*g, "_bucket").orderBy(*order)
    ranked = b.withColumn("_r", F.row_number().over(w))
    joined = ranked.join(F.broadcast(table) if not g else table, [*g, "_bucket"])
    return joined.withColumn(rank_col, (F.col("_offset") + F.col("_r")).cast("long")).drop(
        "_bucket", "_offset", "_r")


def assign_segments(df: DataFrame, order: Sequence[Column | str], bucket: Column,
                    segment_of: Callable[[Column, Column], Column], out_col: str,
                    groups: Sequence[str] = (), group_info: DataFrame | None = None) -> DataFrame:
    """Label each row with ``segment_of(rank, total)`` where ``rank`` is its
    exact 1-based rank by ``order`` within ``groups`` and ``total`` the group
    size. ``segment_of`` must be non-decreasing in rank (a cut list), and may
    use columns of ``group_info`` (one row per group).

    Only rows of buckets that straddle a cut are sorted; all other rows are
    labelled through a join with the per-bucket table.
    """
    g = list(groups)
    b = df.withColumn("_bucket", bucket)
    table = _bucket_table(b, g, group_info)
    info_cols = [c for c in (group_info.columns if group_info is not None else []) if c not in g]
    table = (table
             .withColumn("_first", segment_of(F.col("_offset") + 1, F.col("_total")))
             .withColumn("_last", segment_of(F.col("_offset") + F.col("_n"), F.col("_total")))
             .withColumn("_whole", F.when(F.col("_first") == F.col("_last"), F.col("_first")))
             .select(*g, "_bucket", "_offset", "_total", "_whole", *info_cols))
    joined = b.join(F.broadcast(table) if not g else table, [*g, "_bucket"])
    inner = joined.where(F.col("_whole").isNotNull()).withColumn(out_col, F.col("_whole"))
    w = Window.partitionBy(*g, "_bucket").orderBy(*order)
    edge = (joined.where(F.col("_whole").isNull())
            .withColumn(out_col, segment_of(F.col("_offset") + F.row_number().over(w), F.col("_total"))))
    return inner.unionByName(edge).drop("_bucket", "_offset", "_total", "_whole", *info_cols)


def ceil_share(n: Column, share: float) -> Column:
    """``ceil(share * n)`` in exact integer arithmetic (0.2 of 15 is 3, not 4)."""
    f = Fraction(share).limit_denominator(10 ** 6)
    return F.floor((n * F.lit(f.numerator) + F.lit(f.denominator - 1)) / F.lit(f.denominator)).cast("long")


def split_three_way(test: float = 0.2, valid: float = 0.2) -> Callable[[Column, Column], Column]:
    """Cut list: ``t = ceil(test N)`` ranks to test, ``ceil(valid (N - t))``
    to valid, the rest to train (64/16/20 by default)."""
    def segment(rank: Column, total: Column) -> Column:
        t = ceil_share(total, test)
        v = ceil_share(total - t, valid)
        return F.when(rank <= t, "test").when(rank <= t + v, "valid").otherwise("train")
    return segment


def split_two_way(test: float = 0.2) -> Callable[[Column, Column], Column]:
    """Cut list: the first ``ceil(test N)`` ranks to test, the rest to train."""
    def segment(rank: Column, total: Column) -> Column:
        return F.when(rank <= ceil_share(total, test), "test").otherwise("train")
    return segment
