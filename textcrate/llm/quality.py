"""Text quality by a generalised additive model with pairwise interactions.

Each numeric feature of a text is cut into quantile bins. Boosting cycles over
the features; each step fits a shallow tree to one feature's bins and adds it
to that feature's lookup table. Coarse two-feature tables then take up what
the single tables leave. A score is a sum of table look-ups.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.llm.common import bounded_sample, crc_fold, load
from textcrate.session import materialize

FEATURES = ("log_bytes", "word_bytes", "upper", "digits", "spaces", "line_breaks", "full_stops", "exclamations",
            "bars", "symbols", "other_marks", "distinct_words", "top_word", "repeated_neighbours", "repeated_lines")


def _classes() -> np.ndarray:
    """Byte to class: 0 lower-case letters and non-ASCII, then the order of FEATURES from ``upper`` on."""
    table = np.zeros(256, np.uint8)
    table[:128] = 9
    table[97:123] = 0
    table[65:91] = 1
    table[48:58] = 2
    for marks, kind in ((" \t", 3), ("\r\n", 4), (".,;:", 5), ("!?", 6), ("|", 7), ("#$%&*@^~<>{}[]\\=+_", 8)):
        table[[ord(c) for c in marks]] = kind
    return table


CLASSES = _classes()


def features(text: str | None) -> list[float]:
    """Values of FEATURES for a whole text; all 0 for a null or empty one."""
    if not text:
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    share = np.bincount(CLASSES[raw], minlength=10)[1:] / len(raw)
    found = text.split()
    lines = [x for x in text.split("\n") if x]
    n = max(1, len(found))
    counts = Counter(found)
    same = sum(map(str.__eq__, found, found[1:])) if found else 0
    return [float(np.log(len(raw))), len(raw) / n, *share.tolist(), len(counts) / n,
            max(counts.values(), default=0) / n, same / n, 1 - len(set(lines)) / max(1, len(lines))]


def text_features(text: str) -> Column:
    """Array of FEATURES of a text column."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    return measured(text)


@dataclass
class AdditiveModel:
    """Bin edges, one lookup table per feature, and coarse tables for pairs."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of feature values."""
        total = np.full(len(x), self.base)
        for j, edges in enumerate(self.edges):
            total += self.tables[j][np.searchsorted(edges, x[:, j], side="right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], x[:, i], side="right"),
                           np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def _cut(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of a run of bins."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    gain = left_g ** 2 / (left_h + ridge) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + ridge)
    best = int(np.argmax(gain))
    return float(gain[best] - g.sum() ** 2 / (h.sum() + ridge)), best + 1


def _tree(g: np.ndarray, h: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Leaf value of each bin of a tree grown best-first to ``leaves`` leaves."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        cuts = [(*_cut(g[a:b], h[a:b], ridge), k) for k, (a, b) in enumerate(parts)]
        gain, at, k = max(cuts)
        if gain <= 1e-9:
            break
        a, b = parts.pop(k)
        parts += [(a, a + at), (a + at, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + ridge)
    return out


def _cross(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts each of two features once."""
    sums = []
    for m in (g, h):
        low = m.cumsum(0).cumsum(1)
        a, b = low[:-1, -1:], low[-1:, :-1]
        sums.append((low[:-1, :-1], a - low[:-1, :-1], b - low[:-1, :-1], low[-1, -1] - a - b + low[:-1, :-1]))
    if not sums[0][0].size:
        return 0.0, np.zeros_like(g)
    gain = sum(x ** 2 / (y + ridge) for x, y in zip(*sums))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    q = [float(x[i, j] / (y[i, j] + ridge)) for x, y in zip(*sums)]
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = q
    return float(gain[i, j]), out


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 120, leaves: int = 3,
                 pairs: int = 6, pair_bins: int = 8, pair_rounds: int = 40, rate: float = 0.15,
                 ridge: float = 1.0) -> AdditiveModel:
    """Fit tables by cyclic boosting of the logistic loss. With one class only,
    or no rows, every score is the (smoothed) share of label 1."""
    width = x.shape[1]
    rate_1 = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(rate_1 / (1 - rate_1))), [np.empty(0)] * width, np.zeros((width, bins)),
                          [np.empty(0)] * width, [])
    if len(np.unique(y)) < 2:
        return model
    model.edges = [_edges(x[:, j], bins) for j in range(width)]
    model.coarse = [_edges(x[:, j], pair_bins) for j in range(width)]
    binned = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(model.edges)]
    rough = [np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(model.coarse)]
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, own in enumerate(binned):
            g, h = slopes()
            step = rate * _tree(np.bincount(own, g, bins), np.bincount(own, h, bins), leaves, ridge)
            model.tables[j] += step
            total += step[own]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell = rough[i] * pair_bins + rough[j]
        return tuple(np.bincount(cell, s, pair_bins ** 2).reshape(pair_bins, pair_bins) for s in slopes())

    gains = sorted(((_cross(*grid(i, j), ridge)[0], i, j) for i, j in combinations(range(width), 2)), reverse=True)
    model.pairs = [(i, j, np.zeros((pair_bins, pair_bins))) for _, i, j in gains[:pairs]]
    for _ in range(pair_rounds):
        for i, j, table in model.pairs:
            step = rate * _cross(*grid(i, j), ridge)[1]
            table += step
            total += step[rough[i], rough[j]]
    return model


def fit_quality(scored: DataFrame, labels: DataFrame, max_rows: int = 30_000) -> AdditiveModel:
    """Fit on rows of ``scored`` (doc_id, values) that ``labels`` (doc_id,
    quality) marks 0 or 1; a uniform sample of ``max_rows`` of them when there
    are more. Other labels are left out."""
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    rows = bounded_sample(scored.select("doc_id", "values").join(marked, "doc_id"), "doc_id", max_rows).toPandas()
    x = np.stack(rows["values"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_additive(x, rows["quality"].to_numpy(float))


def score_quality(scored: DataFrame, model: AdditiveModel) -> DataFrame:
    """``scored`` with ``score``, the probability of good quality, from ``values``."""
    @F.pandas_udf("double")
    def probability(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values)) if len(values) else [], dtype=float)

    return scored.withColumn("score", probability("values"))


def predict_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document's whole text; ``held_out`` marks the
    fifth of the documents whose labels the model never sees. Null and empty
    texts get the score of a text whose features are all 0."""
    docs = load(spark, base_dir, "documents").select("doc_id", text_features("text").alias("values"))
    scored = materialize(docs.withColumn("held_out", F.coalesce(crc_fold("doc_id", 5) == 0, F.lit(False))))
    model = fit_quality(scored.where(~F.col("held_out")), load(spark, base_dir, "labels"))
    return (score_quality(scored, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
