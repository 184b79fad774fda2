"""Text classifiers trained by gradient steps on mini-batches.

Texts stay on the executors, dealt out in batch order for each epoch. A task
that holds several whole batches makes their updates one after another, and the
next task goes on with its weights. A batch too large for one task spreads over
several: they sum its loss and gradient, and the driver updates the weights. The
driver never holds more than these.
"""

from __future__ import annotations

import json
import pickle
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textcrate.functions import scores as SC
from textcrate.functions.keys import order_key
from textcrate.operators.ranking import global_rank, hash_bucket
from textcrate.session import materialize, ship_by_value

Weights = list[np.ndarray]


@dataclass(frozen=True)
class BagNetwork:
    """Softmax over the token ids of a text in any order. Each text's counts are
    scaled to length 1."""

    vocabulary: int
    classes: int

    def start(self, seed: int) -> Weights:
        return [np.zeros((self.vocabulary, self.classes)), np.zeros(self.classes)]

    def forward(self, weights: Weights, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each text, and what :meth:`backward` needs."""
        counts = np.stack([np.bincount(np.asarray(t, np.int64), minlength=self.vocabulary) for t in texts]).astype(float)
        counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1.0)
        return counts @ weights[0] + weights[1], counts

    def backward(self, weights: Weights, counts: np.ndarray, errors: np.ndarray) -> Weights:
        """Gradient of the summed loss, given that by each score."""
        return [counts.T @ errors, errors.sum(axis=0)]


@dataclass(frozen=True)
class ConvolutionNetwork:
    """Filters over ``width`` neighbouring word vectors. The largest and the mean
    response of each filter go into a softmax, so the order of words counts."""

    dim: int
    classes: int
    filters: int = 96
    width: int = 2

    def start(self, seed: int) -> Weights:
        random = np.random.default_rng(seed)
        size = self.width * self.dim
        return [random.standard_normal((size, self.filters)) / np.sqrt(size), np.zeros(self.filters),
                random.standard_normal((2 * self.filters, self.classes)) / np.sqrt(2 * self.filters), np.zeros(self.classes)]

    def forward(self, weights: Weights, texts: list[np.ndarray]) -> tuple[np.ndarray, tuple]:
        """As for :class:`BagNetwork`. A text is its word vectors one after the
        other; zeros are put before and after it."""
        edge = np.zeros((self.width - 1, self.dim))
        own = [np.concatenate((edge, np.reshape(t, (-1, self.dim)), edge)) for t in texts]
        windows = [np.lib.stride_tricks.sliding_window_view(x, (self.width, self.dim)).reshape(-1, self.width * self.dim)
                   for x in own]
        responses = [np.maximum(w @ weights[0] + weights[1], 0) for w in windows]
        pooled = np.stack([np.concatenate((r.max(axis=0), r.mean(axis=0))) for r in responses])
        return pooled @ weights[2] + weights[3], (windows, responses, pooled)

    def backward(self, weights: Weights, kept: tuple, errors: np.ndarray) -> Weights:
        windows, responses, pooled = kept
        back = errors @ weights[2].T
        out = [np.zeros_like(weights[0]), np.zeros_like(weights[1]), pooled.T @ errors, errors.sum(axis=0)]
        for w, r, to_max, to_mean in zip(windows, responses, *np.hsplit(back, 2)):
            down = np.tile(to_mean / len(r), (len(r), 1))
            down[r.argmax(axis=0), np.arange(self.filters)] += to_max
            down *= r > 0
            out[0] += w.T @ down
            out[1] += down.sum(axis=0)
        return out


@dataclass(frozen=True)
class Perceptron:
    """One hidden layer over one vector a text."""

    dim: int
    hidden: int
    classes: int

    def start(self, seed: int) -> Weights:
        random = np.random.default_rng(seed)
        return [random.standard_normal((self.dim, self.hidden)) / np.sqrt(self.dim), np.zeros(self.hidden),
                random.standard_normal((self.hidden, self.classes)) / np.sqrt(self.hidden), np.zeros(self.classes)]

    def forward(self, weights: Weights, texts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """As for :class:`BagNetwork`."""
        inner = np.maximum(texts @ weights[0] + weights[1], 0)
        return inner @ weights[2] + weights[3], (texts, inner)

    def backward(self, weights: Weights, kept: tuple, errors: np.ndarray) -> Weights:
        texts, inner = kept
        down = errors @ weights[2].T * (inner > 0)
        return [texts.T @ down, down.sum(axis=0), inner.T @ errors, errors.sum(axis=0)]


Network = BagNetwork | ConvolutionNetwork | Perceptron


def loss_and_gradient(network: Network, weights: Weights, texts: list[np.ndarray], labels: np.ndarray) -> tuple[float, Weights]:
    """Summed cross-entropy of texts with their labels, and its gradient."""
    scores, kept = network.forward(weights, texts)
    scores = scores - scores.max(axis=1, keepdims=True)
    shares = np.exp(scores)
    shares /= shares.sum(axis=1, keepdims=True)
    own = np.arange(len(labels)), labels
    loss = -np.log(np.maximum(shares[own], 1e-300)).sum()
    shares[own] -= 1
    return float(loss), network.backward(weights, kept, shares)


class Adam:
    """Gradient steps scaled by running means of the gradient and of its square."""

    def __init__(self, weights: Weights, rate: float):
        self.rate, self.steps = rate, 0
        self.mean, self.square = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def update(self, weights: Weights, gradient: Weights) -> Weights:
        self.steps += 1
        out = []
        for k, (w, g) in enumerate(zip(weights, gradient)):
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.999 * self.square[k] + 0.001 * g * g
            mean, square = self.mean[k] / (1 - 0.9 ** self.steps), self.square[k] / (1 - 0.999 ** self.steps)
            out.append(w - self.rate * mean / (np.sqrt(square) + 1e-8))
        return out


def train_here(network: Network, texts: np.ndarray, labels: np.ndarray, size: int, epochs: int, patience: int,
               rate: float = 0.001, seed: int = 42) -> Weights:
    """Weights of ``network`` after up to ``epochs`` passes over texts held in
    memory, in shuffled batches of ``size``. Training stops after an epoch whose
    accuracy is below the best so far, if that was first reached at least
    ``patience`` epochs earlier."""
    random, weights = np.random.default_rng(seed), network.start(seed)
    optimizer, best, best_at = Adam(weights, rate), -1.0, 0
    for epoch in range(epochs):
        for own in np.split(random.permutation(len(labels)), range(size, len(labels), size)):
            _, gradient = loss_and_gradient(network, weights, texts[own], labels[own])
            weights = optimizer.update(weights, [g / len(own) for g in gradient])
        accuracy = (network.forward(weights, texts)[0].argmax(axis=1) == labels).mean()
        if accuracy > best:
            best, best_at = accuracy, epoch
        elif accuracy < best and epoch - best_at >= patience:
            break
    return weights


#: Rows that stay together: as many whole batches as fit, or a part of a larger batch.
TOGETHER = 1024


def shuffled_batches(ids: DataFrame, id_col: str, size: int, epochs: int, seed: int) -> DataFrame:
    """(id, ``epoch``, ``step``, ``place``): each epoch's own random order of all
    ids, cut into batches of ``size``, and each row's place in its batch."""
    each = ids.select(id_col, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    keyed = each.withColumn("_key", order_key("batch", seed, "epoch", id_col))
    rank = F.col("_rank") - 1
    return global_rank(keyed, ["_key", id_col], hash_bucket("_key"), ["epoch"], "_rank").select(
        id_col, "epoch", F.floor(rank / size).cast("int").alias("step"), (rank % size).alias("place"))


def train(rows: DataFrame, network: Network, id_col: str, text_col: str, size: int = 16, epochs: int = 15,
          rate: float = 0.01, seed: int = 42, after_epoch: Callable[[int, Weights], None] | None = None) -> tuple[Weights, list[tuple]]:
    """Weights of ``network`` after one update per batch of ``rows`` (id, text,
    ``length``, ``label_id``), and a log of the steps: epoch, step, examples,
    tokens (examples times the longest text), mean loss before the update, and
    seconds. ``after_epoch`` gets each epoch's number and weights.

    Ids must be unique. The same seed gives the same batches and weights."""
    ship_by_value(sys.modules[__name__])
    weights = network.start(seed)
    optimizer, log = Adam(weights, rate), []
    plan = materialize(shuffled_batches(rows, id_col, size, epochs, seed))
    run = max(TOGETHER // size, 1)  # batches that one task takes in turn
    for epoch in range(epochs):
        own = (rows.join(plan.where(F.col("epoch") == epoch), id_col)
               .select(F.floor(F.col("step") / run).alias("run"), "step", "place", "label_id", "length", text_col)
               .repartition("run", F.floor(F.col("place") / TOGETHER) if size > TOGETHER else F.lit(0))
               .sortWithinPartitions("step", "place").persist())
        runs = own.agg(F.max("run")).first()[0]
        for k in range(0 if runs is None else runs + 1):
            start, part = time.perf_counter(), own.where(F.col("run") == k)
            if size <= TOGETHER:
                done = part.mapInPandas(_updates(network, weights, optimizer, text_col), f"{STEP}, state binary").collect()
                weights, means = pickle.loads(done[-1]["state"])
                vars(optimizer).update(means)
                log.extend((epoch, r["step"], r["examples"], r["examples"] * r["longest"], r["loss"], r["seconds"]) for r in done)
                continue
            sums = part.mapInPandas(_sums(network, weights, text_col), "examples long, longest long, loss double, gradient binary").collect()
            examples, loss = (sum(s[c] for s in sums) for c in ("examples", "loss"))
            gradient = [sum(g) / examples for g in zip(*(pickle.loads(s["gradient"]) for s in sums))]
            weights = optimizer.update(weights, gradient)
            longest = max(s["longest"] for s in sums)
            log.append((epoch, k, examples, examples * longest, loss / examples, time.perf_counter() - start))
        own.unpersist()
        if after_epoch:
            after_epoch(epoch, weights)
    return weights, log


STEP = "step int, examples long, longest long, loss double, seconds double"


def _updates(network: Network, weights: Weights, optimizer: Adam, text_col: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Task that updates the weights once for each of its batches, in order. The
    last row carries the weights and the optimizer's means on to the next task."""
    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        now, rows = weights, []
        for step, batch in pd.concat(held).groupby("step"):
            start = time.perf_counter()
            loss, gradient = loss_and_gradient(network, now, batch[text_col].tolist(), batch["label_id"].to_numpy())
            now = optimizer.update(now, [g / len(batch) for g in gradient])
            rows.append((step, len(batch), batch["length"].max(), loss / len(batch), time.perf_counter() - start, None))
        rows[-1] = (*rows[-1][:-1], pickle.dumps((now, vars(optimizer))))
        yield pd.DataFrame(rows, columns=["step", "examples", "longest", "loss", "seconds", "state"])
    return update


def _sums(network: Network, weights: Weights, text_col: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Task that adds up the examples, loss and gradient of its rows."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples, longest, loss, gradient = 0, 0, 0.0, None
        for batch in batches:
            for a in range(0, len(batch), TOGETHER):
                part = batch.iloc[a:a + TOGETHER]
                more, own = loss_and_gradient(network, weights, part[text_col].tolist(), part["label_id"].to_numpy())
                examples, longest, loss = examples + len(part), max(longest, part["length"].max()), loss + more
                gradient = own if gradient is None else [x + y for x, y in zip(gradient, own)]
        if examples:
            yield pd.DataFrame({"examples": [examples], "longest": [longest], "loss": [loss], "gradient": [pickle.dumps(gradient)]})
    return add


def score(rows: DataFrame, network: Network, weights: Weights, text_col: str, reverse: bool = False) -> DataFrame:
    """``rows`` with ``scores`` in place of the text; with ``reverse``, also
    ``reversed_scores``, those of the same text read backwards."""
    ship_by_value(sys.modules[__name__])
    kept = [c for c in rows.columns if c != text_col]

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), TOGETHER):
                part = batch.iloc[a:a + TOGETHER]
                texts = part[text_col].tolist()
                out = part[kept].assign(scores=list(network.forward(weights, texts)[0]))
                if reverse:
                    back = [np.reshape(t, (-1, getattr(network, "dim", 1)))[::-1].ravel() for t in texts]
                    out["reversed_scores"] = list(network.forward(weights, back)[0])
                yield out

    schema = rows.select(*kept).schema
    for c in ("scores", "reversed_scores")[:1 + reverse]:
        schema = schema.add(c, T.ArrayType(T.DoubleType()))
    return rows.mapInPandas(predict, schema)


def accuracy(rows: DataFrame, network: Network, weights: Weights, text_col: str, by: str) -> dict[str, float]:
    """Share of ``rows`` predicted right, for each value of ``by``."""
    right = (SC.argmax(F.col("scores")) == F.col("label_id")).cast("double")
    found = score(rows.select(by, "label_id", text_col), network, weights, text_col)
    return dict(found.groupBy(by).agg(F.avg(right)).collect())


def save_network(spark: SparkSession, network: Network, weights: Weights, path: str) -> None:
    """Write a network and its weights as a table, one row per array."""
    rows = [(k, type(network).__name__, json.dumps(asdict(network)), list(w.shape), w.ravel().tolist()) for k, w in enumerate(weights)]
    spark.createDataFrame(rows, "part int, kind string, settings string, shape array<int>, weights array<double>").write.parquet(path)


def load_network(spark: SparkSession, path: str) -> tuple[Network, Weights]:
    """What :func:`save_network` wrote."""
    rows = spark.read.parquet(path).orderBy("part").collect()
    kind = {k.__name__: k for k in (BagNetwork, ConvolutionNetwork, Perceptron)}[rows[0]["kind"]]
    return kind(**json.loads(rows[0]["settings"])), [np.reshape(r["weights"], r["shape"]) for r in rows]
