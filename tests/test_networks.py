"""Mini-batch training: gradients, single steps, batch counts and word order."""

from __future__ import annotations

import numpy as np
import pytest

from conftest_shared import table_dir
from textcrate.operators import networks as N
from textcrate.plans import networks as P

ROWS = "id long, text array<double>, length int, label_id int"


@pytest.mark.parametrize("network, texts", [
    (N.BagNetwork(6, 3), [np.array([1, 2, 2]), np.array([5]), np.array([], int)]),
    (N.ConvolutionNetwork(4, 3, filters=5, width=2), [np.linspace(-1, 1, 12), np.ones(4), np.array([])])])
def test_gradient_equals_finite_differences(network, texts):
    rng, labels = np.random.default_rng(1), np.array([0, 2, 1])
    weights = [w + 0.3 * rng.standard_normal(w.shape) for w in network.start(3)]
    _, gradient = N.loss_and_gradient(network, weights, texts, labels)
    for w, g in zip(weights, gradient):
        for at in list(np.ndindex(w.shape))[::3]:
            own, w[at] = w[at], w[at] + 1e-5
            above, _ = N.loss_and_gradient(network, weights, texts, labels)
            w[at] = own - 1e-5
            below, _ = N.loss_and_gradient(network, weights, texts, labels)
            w[at] = own
            assert abs((above - below) / 2e-5 - g[at]) < 1e-5


def test_one_batch_is_one_step(spark, monkeypatch):
    monkeypatch.setattr(N, "TOGETHER", 4)  # the batch spreads over several tasks
    texts = [[0.0, 1.0], [1.0], [1.0, 1.0], [2.0]] * 5
    rows = spark.createDataFrame([(i, t, len(t), i % 2) for i, t in enumerate(texts)], ROWS)
    weights, log = N.train(rows, N.BagNetwork(3, 2), "id", "text", size=20, epochs=1, rate=0.5)
    counts = np.array([[1, 1, 0], [0, 1, 0], [0, 2, 0], [0, 0, 1]] * 5, float)
    counts /= np.linalg.norm(counts, axis=1, keepdims=True)
    errors = np.full((20, 2), 0.5) - np.eye(2)[np.arange(20) % 2]
    gradient = counts.T @ errors / 20
    assert np.allclose(weights[0], -0.5 * gradient / (np.abs(gradient) + 1e-8))  # the first step of Adam
    assert log[0][:4] == (0, 0, 20, 40) and log[0][4] == pytest.approx(np.log(2)) and len(log) == 1


def test_smaller_batches_make_more_updates(spark):
    rows = spark.createDataFrame([(i, [float(i % 3)], 1, i % 3) for i in range(100)], ROWS)
    for size, steps in ((16, 7), (32, 4), (64, 2)):
        weights, log = N.train(rows, N.BagNetwork(3, 3), "id", "text", size, epochs=2)
        assert [r[:2] for r in log] == [(e, s) for e in range(2) for s in range(steps)]
        assert sum(r[2] for r in log) == 200 and log[-1][4] < log[0][4]
        again, _ = N.train(rows, N.BagNetwork(3, 3), "id", "text", size, epochs=2)
        assert all((a == b).all() for a, b in zip(weights, again))
    assert N.train(rows.limit(0), N.BagNetwork(3, 3), "id", "text")[1] == []


def test_word_order_alone_tells_texts_apart(spark, tmp_path):
    one, two, rng = [1.0, 0.0], [0.0, 1.0], np.random.default_rng(4)
    texts = []
    for i in range(160):  # both classes hold the same words; only their order differs
        pads = rng.normal(0, 0.1, (2, 2 * rng.integers(1, 5))).tolist()
        texts.append((i, pads[0] + (one + two if i % 2 else two + one) + pads[1], 2, i % 2))
    rows = spark.createDataFrame(texts, ROWS)
    network = N.ConvolutionNetwork(2, 2, filters=8)
    weights, _ = N.train(rows.where("id < 120"), network, "id", "text", 30, 12, 0.05)
    N.save_network(spark, network, weights, f"{tmp_path}/model")
    held_out = rows.where("id >= 120")
    found = N.score(held_out, *N.load_network(spark, f"{tmp_path}/model"), "text", reverse=True).collect()
    assert len(found) == 40 and sum(np.argmax(r["scores"]) == r["label_id"] for r in found) >= 38
    assert sum(np.argmax(r["reversed_scores"]) != r["label_id"] for r in found) >= 38
    assert {tuple(r["scores"]) for r in found} == {tuple(r["scores"]) for r in N.score(held_out, network, weights, "text").collect()}


def test_genre_training_log(spark, tmp_path):
    steps = P.minibatch_genre_training(spark, table_dir("sf0.001"), size=64, epochs=3, out_dir=str(tmp_path)).toPandas()
    train = spark.read.parquet(f"{tmp_path}/sequences").where("split = 'train'").count()
    assert (steps.groupby("epoch")["examples"].sum() == train).all() and len(steps) == 3 * -(-train // 64)
    loss = steps.groupby("epoch")["loss"].mean()
    assert loss[2] < loss[0] and (steps["tokens"] <= 200 * steps["examples"]).all()
    assert spark.read.parquet(f"{tmp_path}/accuracy").count() == 6 and spark.read.parquet(f"{tmp_path}/throughput").count() > 0
    assert P.minibatch_genre_training(spark, table_dir("sf0.001"), more_than=10 ** 6).count() == 0


def test_order_aware_genres(spark, tmp_path):
    found = P.order_aware_genre_classifier(spark, table_dir("sf0.001"), out_dir=str(tmp_path)).toPandas()
    assert found["plot_id"].is_unique
    assert (found["prediction"] == found["label_id"]).mean() >= found["label_id"].value_counts(normalize=True).max() + 0.1
    lengths = spark.read.parquet(f"{tmp_path}/sequences").toPandas().set_index("plot_id")["length"]
    far = [np.abs(np.subtract(a, b)).max() > 0.001 for i, a, b in zip(found["plot_id"], found["scores"], found["reversed_scores"]) if lengths[i] >= 20]
    assert np.mean(far) > 0.5


def test_many_batches_share_a_job(spark):
    rows = spark.createDataFrame([(i, [float(i % 3)], 1, i % 3) for i in range(120)], ROWS)
    spark.sparkContext.setJobGroup("many batches", "training")
    try:
        _, log = N.train(rows, N.BagNetwork(3, 3), "id", "text", size=1, epochs=1)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("many batches")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(log) == 120 and len(jobs) < 60


def test_the_next_task_goes_on_with_the_weights(spark, monkeypatch):
    texts = [[float(a == i % 2) for a in range(2)] * (1 + i % 3) for i in range(40)]
    rows = spark.createDataFrame([(i, t, len(t) // 2, i % 2) for i, t in enumerate(texts)], ROWS)
    network = N.ConvolutionNetwork(2, 2, filters=4)
    together, log = N.train(rows, network, "id", "text", size=4, epochs=2)
    monkeypatch.setattr(N, "TOGETHER", 8)  # two batches a task
    apart, same_log = N.train(rows, network, "id", "text", size=4, epochs=2)
    assert all(np.allclose(a, b) for a, b in zip(together, apart))
    assert [r[:4] for r in log] == [r[:4] for r in same_log] and len(log) == 20
