"""Laws of the jobs whose exact rows are open (random choices, estimates,
fitted models), checked on the real tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest_shared import table_dir
from textcrate.plans import cast as C
from textcrate.plans import genre as G
from textcrate.plans import models as MO
from textcrate.plans import tokens as K

FOLDERS = ["sf0.01", "odd"]


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_random_split_is_exact_and_stable(spark, folder):
    base = table_dir(folder)
    a = G.random_split_plots(spark, base)
    n = G.usable_plots(G.plots(spark, base)).count()
    got = dict(a.groupBy("split").count().collect())
    t = math.ceil(n / 5)
    v = math.ceil((n - t) / 5)
    assert (got.get("test", 0), got.get("valid", 0), got.get("train", 0)) == (t, v, n - t - v)
    assert a.select("plot_id").distinct().count() == n
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = G.random_split_plots(spark, base)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_split_quotas(spark, folder):
    base = table_dir(folder)
    s = G.stratified_genre_split(spark, base)
    per = s.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t"))
    stats = rows(per)
    total = sum(r["n"] for r in stats)
    assert sum(r["t"] for r in stats) == math.ceil(total / 5)
    for r in stats:
        assert r["t"] in (r["n"] // 5, r["n"] // 5 + 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cap_is_exact(spark, folder):
    base = table_dir(folder)
    capped = dict(G.cap_per_genre(spark, base, cap=3).groupBy("label").count().collect())
    sizes = dict(G.genre_class_counts(spark, base).select("label", "n").collect())
    assert capped == {k: min(3, v) for k, v in sizes.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_shuffle_and_batches_are_permutations(spark, folder):
    base = table_dir(folder)
    pos = [r["position"] for r in G.shuffle_plots(spark, base).collect()]
    assert sorted(pos) == list(range(len(pos)))
    b = K.training_batches(spark, base, size=16, epochs=2)
    for epoch in (0, 1):
        sizes = sorted(dict(b.where(F.col("epoch") == epoch).groupBy("batch_id").count().collect()).items())
        n = sum(v for _, v in sizes)
        assert [k for k, _ in sizes] == list(range(math.ceil(n / 16)))
        assert all(v == 16 for _, v in sizes[:-1]) and 0 < sizes[-1][1] <= 16


@pytest.mark.parametrize("folder", FOLDERS)
def test_genre_dataset_laws(spark, folder):
    ds = G.genre_dataset(spark, table_dir(folder), more_than=3, cap=5)
    stats = rows(ds.groupBy("label", "label_id").agg(F.count(F.lit(1)).alias("n"),
                                                     F.count_if(F.col("split") == "test").alias("t")))
    assert stats and all(r["n"] <= 5 for r in stats)
    assert sorted(r["label_id"] for r in stats) == list(range(len(stats)))
    assert sorted(stats, key=lambda r: r["label"].encode()) == sorted(stats, key=lambda r: r["label_id"])
    assert sum(r["t"] for r in stats) == math.ceil(sum(r["n"] for r in stats) / 5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_masked_dataset_hides_own_name(spark, folder, tmp_path):
    ds = C.cast_dataset_masked(spark, table_dir(folder), out_dir=str(tmp_path / "cast"))
    assert ds.where(F.instr("text", F.col("entity")) > 0).count() == 0
    whole = C.mask_chunks_whole_words(spark, table_dir(folder))
    assert whole.where(F.instr("text", F.col("entity")) > 0).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_summaries(spark, folder):
    base = table_dir(folder)
    exact = dict(K.token_counts(spark, base).select("token", "n").collect())
    total = sum(exact.values())
    approx = dict(K.approx_token_counts(spark, base, k=50).collect())
    assert len(approx) <= 100
    assert all(abs(approx[t] - exact[t]) <= 0.001 * total for t in approx)
    kth = sorted(exact.values(), reverse=True)[min(49, len(exact) - 1)]
    assert all(t in approx for t, c in exact.items() if c > kth + 0.002 * total)
    est = rows(K.approx_distinct_tokens(spark, base))
    toks = K.plot_tokens(spark, base).join(G.clean_genres(spark, base).select("plot_id", "label"), "plot_id")
    truth = dict(toks.groupBy("label").agg(F.count_distinct("token")).collect())
    for r in est:
        assert abs(r["distinct_tokens"] - truth.get(r["label"], 0)) <= 0.02 * max(truth.get(r["label"], 0), 1)
    q = rows(K.approx_plot_length_quantiles(spark, base))
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in q)


def test_classifier_beats_majority(spark, tmp_path):
    base = table_dir("sf0.1")
    preds = MO.fit_genre_classifier(spark, base, more_than=10, cap=100, out_dir=str(tmp_path / "g"))
    stats = preds.agg(F.avg((F.col("label_id") == F.col("prediction")).cast("double")).alias("acc"),
                      F.count(F.lit(1)).alias("n")).first()
    top = preds.groupBy("label_id").count().agg(F.max("count")).first()[0]
    assert stats["acc"] >= top / stats["n"] + 0.1
    again = MO.fit_genre_classifier(spark, base, more_than=10, cap=100, out_dir=str(tmp_path / "g2"))
    assert sorted((r["plot_id"], r["prediction"]) for r in preds.collect()) == sorted(
        (r["plot_id"], r["prediction"]) for r in again.collect())


def test_default_thresholds_need_the_short_plots_in_small_tables(spark):
    assert G.genre_label_dictionary(spark, table_dir("sf0.01")).count() == 0
    assert MO.fit_genre_classifier(spark, table_dir("sf0.01")).count() > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_cast_sequences_match_brute_force(spark, folder, tmp_path):
    import re

    import pyarrow.parquet as pq

    from textcrate.plans import splitfiles as SF

    lines = pq.read_table(f"{table_dir(folder)}/labelled_lines.parquet").to_pylist()
    name = re.compile(r"^cast([^_]*)_([0-9]+)_(masked_)?(train|valid|test)\.csv$")
    valid = []
    for r in lines:
        m = name.match(r["file_name"])
        if not m or not m.group(3) or r["text"] is None or r["label_raw"].strip() not in set("0123456789"):
            continue
        valid.append((r["line_id"], m.group(1), m.group(4), int(r["label_raw"].strip()), r["text"]))
    toks = {lid: [t.lower() for t in re.findall(r"[A-Za-z]+", text)] for lid, _, _, _, text in valid}
    vocab = {}
    for study in {v[1] for v in valid}:
        counts, first = {}, {}
        for lid, s, split, _, _ in sorted(valid):
            if s != study or split != "train":
                continue
            for pos, t in enumerate(toks[lid]):
                counts[t] = counts.get(t, 0) + 1
                first.setdefault(t, (lid, pos))
        kept = sorted((first[t], t) for t, n in counts.items() if n >= 3)
        vocab[study] = {t: i + 2 for i, (_, t) in enumerate(kept)}
    want = {}
    for lid, s, split, label, _ in valid:
        ids = [vocab[s].get(t, 1) for t in toks[lid][:200]]
        want[lid] = (s, split, label, ids + [0] * (200 - len(ids)), min(200, len(toks[lid])))
    got = {r["line_id"]: (r["study"], r["split"], r["label_id"], list(r["token_ids"]), r["length"])
           for r in SF.cast_sequence_dataset(spark, table_dir(folder), out_dir=str(tmp_path / "out")).collect()}
    assert got == want


def test_transformer_genre_dataset_covers_both_corpora():
    from conftest_shared import table_dir as folder_of
    from pyspark.sql import SparkSession

    ds = G.transformer_genre_dataset(SparkSession.getActiveSession(), folder_of("sf0.001")).toPandas()
    sizes = ds.groupby("label").size()
    assert ds["plot_id"].is_unique and len(sizes) >= 4 and sizes.between(201, 400).all()
    assert (ds["split"] == "test").sum() == -(-len(ds) // 5)
    assert ds.groupby("label")["label_id"].first().tolist() == list(range(len(sizes)))
