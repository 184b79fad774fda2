"""Whole jobs on small tables: exchange, embeddings, classifiers and empty inputs."""

from __future__ import annotations

import functools

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest_shared import normalized_rows, table_dir
from textcrate.operators import sketches
from textcrate.plans import ablation, cast, exchange, genre, models
from textcrate.sources.tables import SCHEMAS


def test_csv_keeps_every_character(spark, tmp_path):
    # Made-up texts that CSV readers tend to damage.
    texts = [None, "", " a ", "\ta", '"', '""', 'a"b', "\\", '\\"', "a\r\nb", "a\nb", "a\rb", "\r", "\n", "﻿x",
             "Zoë, Ågren", "Unknown", "#x", "\\N", "null", "a\\", ",", " x"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    exchange.write_exchange_csv(df, f"{tmp_path}/csv")
    got = exchange.read_exchange_csv(spark, f"{tmp_path}/csv", df.schema).collect()
    assert {r["n"]: r["text"] for r in got} == dict(enumerate(texts)) and len(got) == len(texts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corpus_survives_csv(spark, folder):
    want, got = genre.plots(spark, table_dir(folder)), exchange.corpus_csv_exchange(spark, table_dir(folder))
    assert got.schema == want.schema and normalized_rows(got.collect()) == normalized_rows(want.collect())


def test_ablation_lines(spark):
    # A made-up log.
    epoch = "Epoch [%d]: train loss nan, train_acc: 0.5  val loss 2, val accuracy %s"
    lines = [epoch % (0, "0.9"), "|---|", " | A B |\r", "|---|", epoch % (0, "0.1"), epoch % (1, "0.3"), epoch % (2, "0.3"),
             epoch % (1, "0.2"), "Epoch [3]: train lo", "", "|EMPTY|", "| A B |", epoch % (5, "0.4") + "\n"]
    df = spark.createDataFrame([(i, "x.txt", i, s) for i, s in enumerate(lines)], SCHEMAS["ablation_log"])
    rows = ablation.parse_ablation_lines(df).orderBy("line_no").collect()
    assert [(r["line_no"], r["reason"]) for r in rows if r["reason"]] == [(0, "epoch before any title"), (8, "not an epoch line")]
    assert [(r["block"], r["variant"], r["epoch"]) for r in rows if not r["reason"]] == [
        (1, "A B", 0), (1, "A B", 1), (1, "A B", 2), (1, "A B", 1), (3, "A B", 5)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cast_classifier_beats_the_largest_class(spark, folder):
    base = table_dir(folder)
    got = models.fit_cast_classifier(spark, base).toPandas()
    lines = models.masked_study_lines(spark, base).where("split = 'test'")
    assert sorted(got["line_id"]) == sorted(r[0] for r in lines.select("line_id").collect())
    assert all(len(s) == 10 and int(np.argmax(s)) == p for s, p in zip(got["scores"], got["prediction"]))
    for _, own in got.groupby("study"):
        assert (own["label_id"] == own["prediction"]).mean() > own["label_id"].value_counts(normalize=True).max()


def test_main_actor_of_every_plot(spark):
    base = table_dir("sf0.01")
    got = models.predict_main_actor(spark, base).toPandas()
    lengths = {r[0]: r[1] for r in genre.plots(spark, base, [F.length("plot")], where=~genre.is_blank(F.col("plot"))).collect()}
    assert dict(zip(got["plot_id"], got["chunks"])) == {i: max(1, n // 1000) for i, n in lengths.items()}
    assert np.allclose(got["scores"].map(sum), 1, atol=1e-6) and (got["scores"].map(min) >= 0).all()
    names = {r["label_id"]: r["entity"] for r in cast.top_cast(spark, base).collect()}
    assert (got["prediction"].map(names) == got["entity"]).all()
    credits = {(r["plot_id"], r["entity"]) for r in cast.cast_mentions(spark, base).collect()}
    assert [(i, e) in credits for i, e in zip(got["plot_id"], got["entity"])] == got["credited"].tolist()


def test_every_plot_gets_a_genre(spark):
    base = table_dir("sf0.001")
    got = models.predict_genres(spark, base).toPandas()
    assert sorted(got["plot_id"]) == sorted(r[0] for r in genre.plots(spark, base, [], short=True).collect())
    assert got.groupby("prediction")["label"].nunique().max() == 1 and got["label"].notna().all()
    assert all(int(np.argmax(s)) == p for s, p in zip(got["scores"], got["prediction"]))


def test_frequent_items_stay_within_the_allowed_error(spark):
    items = spark.range(60_000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("hot"), F.col("id") % 30)).otherwise(F.concat(F.lit("rare"), "id")).alias("w"))
    got = {r["w"]: r["n"] for r in sketches.heavy_hitters(items.unionByName(items.limit(5).select(F.lit(None).alias("w"))), "w", 10).collect()}
    exact = {f"hot{k}": 2000 for k in range(0, 30, 3)}
    assert len(got) <= 20 and set(exact) <= set(got)
    assert all(abs(n - exact.get(w, 1)) <= 0.001 * 60_000 for w, n in got.items())
    assert sketches.heavy_hitters(items.limit(0), "w", 10).count() == 0
