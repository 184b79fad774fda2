"""Attach one-row aggregates (totals, split points, report figures) to
other rows as scalar subqueries.

A scalar subquery is planned once and its value is shipped with the tasks
that read it, so a global total never needs a join, let alone a cross join,
and never pulls the table it is attached to into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of ``one_row`` (a global aggregate with exactly one
    row) to each row of ``df``."""
    packed = one_row.select(F.struct(*one_row.columns).alias("_s")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in one_row.columns])
