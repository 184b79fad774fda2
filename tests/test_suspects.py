"""Suspected genre labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest_shared import table_dir
from textcrate.plans import crossval


def test_suspects_follow_the_thresholds(spark):
    rng = random.Random(4)
    rows = []
    for i in range(200):
        x = [rng.choice([0.125, 0.25, 0.375, 0.5, 0.875]) for _ in range(3)]
        rows.append((i, "abc"[i % 3], i % 3, x))
    limits = [sum(r[3][k] for r in rows if r[2] == k) / sum(r[2] == k for r in rows) for k in range(3)]
    want, gaps = {}, []
    for i, label, k, x in rows:
        fits = [(-x[j], j) for j in range(3) if x[j] >= limits[j]]
        best = min(fits)[1] if fits else None
        want[i] = ("abc"[best] if fits else None, best not in (None, k))
        if want[i][1]:
            gaps.append((x[k] - x[best], i))
    rank = {i: n for n, (_, i) in enumerate(sorted(gaps), 1)}
    got = crossval.suspect_labels(spark.createDataFrame(rows, "plot_id long, label string, label_id int, scores array<double>"),
                                  spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "label string, label_id int")).collect()
    assert {r["plot_id"]: (r["suggested"], r["suspect"]) for r in got} == want
    assert {r["plot_id"]: r["rank"] for r in got if r["rank"]} == rank and len(rank) > 20


def test_swapped_labels_are_suspected(spark, monkeypatch):
    """One in twenty plots gets another genre on purpose."""
    rows = crossval.G.genre_rows
    swapped = (F.xxhash64("plot_id") % 20 == 0) & F.col("label").isin("drama", "comedy")
    other = F.when(swapped, F.when(F.col("label") == "drama", "comedy").otherwise("drama")).otherwise(F.col("label"))
    monkeypatch.setattr(crossval.G, "genre_rows", lambda *a, **k: rows(*a, **k).withColumn("label", other))
    got = crossval.likely_wrong_genres(spark, table_dir("sf0.001"))
    wrong = (F.xxhash64("plot_id") % 20 == 0) & F.col("label").isin("drama", "comedy")
    share = dict(got.groupBy(wrong.alias("w")).agg(F.avg(F.col("suspect").cast("int"))).collect())
    assert share[True] > 5 * share[False] and share[True] > 0.5
    scored = got.toPandas()
    names = sorted(scored["label"].unique())
    right = sum(names[max(range(len(x)), key=x.__getitem__)] == label for label, x in zip(scored["label"], scored["scores"]))
    assert right / len(scored) > scored["label"].value_counts(normalize=True).max()
    assert crossval.likely_wrong_genres(spark, table_dir("sf0.001"), more_than=10 ** 6).count() == 0
