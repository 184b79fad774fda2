"""Column expressions over arrays of class scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(scores: Column) -> Column:
    """0-based index of the largest score, the first on a tie; null when the
    array is null or empty."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def logsumexp(scores: Column) -> Column:
    """ln(sum(exp(scores))), shifted by the maximum for stability."""
    m = F.array_max(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(total)


def score_at(scores: Column, index: Column) -> Column:
    """``scores[index]`` (0-based), null when out of range."""
    return F.get(scores, index)


def cross_entropy(scores: Column, label: Column) -> Column:
    """Per-row loss: logsumexp(scores) - scores[label]."""
    return logsumexp(scores) - score_at(scores, label)


def valid_label(scores: Column, label: Column) -> Column:
    """True when ``label`` is a valid 0-based index into ``scores``."""
    return scores.isNotNull() & (label >= 0) & (label < F.size(scores))
