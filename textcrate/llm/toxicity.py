"""Toxicity grades by cumulative-link ordinal regression.

Severity has ordered grades. One weight per text feature is shared by all
thresholds, so the model is P(grade >= k) = sigmoid(w.x - cut_k) with growing
cuts, and the expected severity is the sum of these probabilities. Features
are the words and word beginnings that labelled documents show to matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.llm.common import bounded_sample, crc_fold, load, words
from textcrate.session import materialize

#: Grades 1 to GRADES divide toxic documents by how much toxic wording they hold.
GRADES = 3


def terms(tokens: list[bytes]) -> Counter:
    """Occurrences of each word and, for words of 4 bytes or more, of their
    beginnings of 4 and of up to 5 bytes. A short insult thus has as many terms
    as a long one."""
    found = Counter(tokens)
    for word, n in list(found.items()):
        if len(word) >= 4:
            found[word[:4] + b"*"] += n
            found[word[:5] + b"**"] += n
    return found


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents that hold each term, added up per task."""
    seen = {0: Counter(), 1: Counter()}

    def flush() -> pd.DataFrame:
        keys = list(seen[0].keys() | seen[1].keys())
        out = pd.DataFrame({"term": keys, "clean": [seen[0][k] for k in keys], "toxic": [seen[1][k] for k in keys]})
        seen[0].clear()
        seen[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen[int(toxic)].update(terms(words(text)).keys())
            if len(seen[0]) + len(seen[1]) > 400_000:
                yield flush()
    yield flush()


@dataclass
class OrdinalModel:
    """Terms with their weights, and the cut of each grade from 1 up."""

    columns: dict[bytes, int]
    weights: np.ndarray
    cuts: np.ndarray

    def __post_init__(self):
        self.starts = {term[:4] for term in self.columns}

    def at_least(self, text: str | None) -> np.ndarray:
        """P(grade >= k) for k from 1 up."""
        total = 0.0
        starts = self.starts
        for term, n in terms([w for w in words(text) if w[:4] in starts]).items():
            column = self.columns.get(term)
            if column is not None:
                total += self.weights[column] * np.log1p(n)
        return 1 / (1 + np.exp(np.clip(self.cuts - total, -500, 500)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, steps: int = 400, rate: float = 0.2,
                ridge: float = 5.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights and growing cuts that maximise the likelihood of ``grade`` (0 to
    ``grades``), by gradient steps with adaptive rates. Gaps between cuts are
    kept positive as exponentials. A weight is held back by ``ridge`` over the
    number of rows that hold its term, so a term seen by chance in a few toxic
    rows gains little, and more rows allow larger weights."""
    width = x.shape[1]
    penalty = ridge / (np.maximum(1, (x > 0).sum(axis=0)) * max(1, len(x)))
    share = [(np.mean(grade >= k) if len(grade) else 0) for k in range(1, grades + 1)]
    first = np.log((1 - share[0] + 1e-3) / (share[0] + 1e-3))
    p = np.concatenate((np.zeros(width), [first], np.zeros(grades - 1)))
    mean, square = np.zeros_like(p), np.zeros_like(p)
    rows = np.arange(len(grade))
    for t in range(1, steps + 1 if len(grade) else 1):
        gaps = np.exp(p[width + 1:])
        cuts = p[width] + np.concatenate(([0.0], np.cumsum(gaps)))
        over = 1 / (1 + np.exp(np.clip(cuts[None] - (x @ p[:width].astype(x.dtype))[:, None], -30, 30)))
        bounds = np.concatenate((np.ones((len(x), 1)), over, np.zeros((len(x), 1))), axis=1)
        slope = bounds * (1 - bounds)
        mass = np.maximum(bounds[rows, grade] - bounds[rows, grade + 1], 1e-9)
        low, high = slope[rows, grade] / mass, slope[rows, grade + 1] / mass
        by_cut = np.stack([np.where(grade == k, -low, 0) + np.where(grade == k - 1, high, 0)
                           for k in range(1, grades + 1)], axis=1).mean(axis=0)
        tails = by_cut[::-1].cumsum()[::-1]
        g = np.concatenate((x.T @ (low - high).astype(x.dtype) / len(x) - penalty * p[:width], [tails[0]], tails[1:] * gaps))
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        p = p + rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-9)
    return p[:width], p[width] + np.concatenate(([0.0], np.cumsum(np.exp(p[width + 1:]))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 256,
                   min_docs: int = 5) -> OrdinalModel:
    """Fit on the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id,
    toxic) marks 0 or 1; a uniform sample of ``max_rows`` labels when there
    are more. Of the terms in at least ``min_docs`` labelled documents, the
    ``max_terms`` whose document shares differ most between the classes become
    features.

    Labels say only whether a document is toxic, not how much. Its grade is
    derived: toxic documents are cut into equal parts by how much they hold of
    the terms that are at least eight times as common in them. Severity thus
    means the amount of toxic wording, not a judgement of people."""
    marked = bounded_sample(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct(),
                            "doc_id", max_rows)
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "toxic"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = (F.col(c) / (sizes.get(k, 0) + 1.0) for k, c in ((0, "clean"), (1, "toxic")))
    counted = (rows.mapInPandas(_document_counts, "term binary, clean long, toxic long")
               .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where(F.col("clean") + F.col("toxic") >= min_docs))
    pooled = (F.col("clean") + F.col("toxic")) / (sum(sizes.values()) + 1.0)
    chosen = (counted.withColumn("apart", (toxic - clean) / F.sqrt(pooled * (1 - pooled) + 1e-6))
              .withColumn("strong", toxic > 8 * (clean + 1.0 / (sizes.get(0, 0) + 1.0)))
              .orderBy(F.desc(F.abs("apart")), "term").limit(max_terms).collect())
    columns = {bytes(r["term"]): k for k, r in enumerate(chosen)}
    strong = {k for k, r in enumerate(chosen) if r["strong"]}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, is_toxic in zip(batch["text"], batch["toxic"]):
                found = terms(words(text))
                own = [(columns[t], n) for t, n in found.items() if t in columns]
                out.append((int(is_toxic), [k for k, _ in own], [n for _, n in own],
                            float(sum(np.log1p(n) for k, n in own if k in strong))))
            yield pd.DataFrame(out, columns=["toxic", "terms", "counts", "amount"])

    seen = rows.mapInPandas(encode, "toxic int, terms array<int>, counts array<int>, amount double").toPandas()
    x = np.zeros((len(seen), len(columns)), np.float32)
    for i, (own, n) in enumerate(zip(seen["terms"], seen["counts"])):
        x[i, np.asarray(own, int)] = np.log1p(np.asarray(n, float))
    is_toxic, amount = seen["toxic"].to_numpy(int), seen["amount"].to_numpy(float)
    steps = np.quantile(amount[is_toxic == 1], np.arange(1, GRADES) / GRADES) if is_toxic.any() else np.zeros(2)
    grade = is_toxic * (1 + np.searchsorted(steps, amount))
    return OrdinalModel(columns, *fit_ordinal(x, grade, GRADES))


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, expected ``severity`` (0 to GRADES), ``toxic_probability`` and
    ``toxic`` (a probability of 0.5 or more) of each row of ``docs`` (doc_id,
    text). Null and empty texts hold no term and get the lowest severity that
    a text without negative terms can have."""
    @F.pandas_udf("severity double, toxic_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        found = [model.at_least(text) for text in texts]
        return pd.DataFrame({"severity": [float(p.sum()) for p in found],
                             "toxic_probability": [float(p[0]) for p in found]})

    return (docs.select("doc_id", grade("text").alias("_grade")).select("doc_id", "_grade.*")
            .withColumn("toxic", F.col("toxic_probability") >= 0.5))


def predict_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of every document. ``held_out`` marks the fifth of the
    documents whose labels the model never sees."""
    docs = load(spark, base_dir, "documents")
    held_out = F.coalesce(crc_fold("doc_id", 5) == 0, F.lit(False))
    model = learn_toxicity(docs, load(spark, base_dir, "labels").where(~held_out))
    return grade_toxicity(docs, model).withColumn("held_out", held_out)
