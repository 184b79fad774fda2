"""Bounded-memory summaries: frequent items, distinct counts, quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Values that a frequent-item sketch tracks; estimates are off by at most 0.03% of all rows.
TRACKED = 10_000


def heavy_hitters(df: DataFrame, col: str, k: int, tracked: int = TRACKED) -> DataFrame:
    """Up to ``2k`` most frequent values of ``col`` with estimated counts ``n``.

    Each task keeps one frequent-item sketch of at most ``tracked`` values.
    The sketches are merged in 64 groups first, so that no task merges those
    of all others. Counts are exact while fewer than ``tracked`` values occur."""
    if 2 * k > tracked:
        raise ValueError(f"2 * k must not exceed the {tracked} tracked values")
    items = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_item"))
    parts = items.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(64))).groupBy("_part").agg(
        F.expr(f"approx_top_k_accumulate(_item, {tracked})").alias("_sketch"))
    # Grouping by a constant gives no row, instead of an error, where there is no sketch to merge.
    merged = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"))
    found = merged.select(F.expr(f"inline(approx_top_k_estimate(_sketch, {2 * k}))"))
    return found.select(F.col("item").alias(col), F.col("count").alias("n"))


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, lg_config_k: int = 16,
                    out_col: str = "distinct") -> DataFrame:
    """HyperLogLog estimate of distinct ``col`` values per group.

    Each task builds a compact DataSketches HLL per group (exact list mode
    while small); only the sketches cross the shuffle and are unioned. With
    ``lg_config_k = 16`` the relative standard error is about 0.4%.
    """
    sketch = F.hll_sketch_agg(col, lg_config_k)
    return df.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out_col))


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, qs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles of ``col`` per group; each value occurs in
    the data and its rank is within ``n / accuracy`` of the target."""
    p = F.percentile_approx(col, list(qs), accuracy)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), p.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
