"""Genre classifiers trained on shuffled mini-batches.

Both learn from the balanced genre sequences of ``film_plots`` and
``short_plots`` (see :func:`textcrate.plans.models.genre_sequence_rows`): at
most 100 plots of each frequent genre, split 64/16/20.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.functions import scores as SC
from textcrate.operators import networks as N
from textcrate.plans.models import genre_sequence_rows
from textcrate.plans.vectors import accepted_vectors, align_vectors, embed_sequences
from textcrate.session import job_dir, materialize, saved_table

STEPS = "epoch int, step int, examples int, tokens long, loss double, seconds double"


def minibatch_genre_training(spark: SparkSession, base_dir: str, size: int = 16, epochs: int = 15, seed: int = 42,
                             more_than: int = 200, cap: int = 100, out_dir: str | None = None) -> DataFrame:
    """One row per training step of a genre classifier: ``epoch``, ``step``,
    ``examples``, ``tokens`` (padded to the longest text of the batch), mean
    ``loss`` before the update, and ``seconds``.

    Accuracy on valid and test plots after each epoch goes to ``<out>/accuracy``,
    mean loss and tokens per second of every five steps to ``<out>/throughput``,
    the trained classifier to ``<out>/model``. Without a frequent genre there are
    no steps."""
    path = out_dir or job_dir(spark, "minibatch_genre_training")
    data, vocabulary = genre_sequence_rows(spark, base_dir, more_than, cap, seed)
    known = F.slice("token_ids", 1, F.col("length")).alias("token_ids")
    data = saved_table(data.select("plot_id", "split", "label_id", "length", known), f"{path}/sequences")
    train, held_out = (data.where(F.col("split").isin(*s)) for s in (["train"], ["valid", "test"]))
    classes, words = data.agg(F.max("label_id")).first()[0], vocabulary.count()
    if classes is None:
        return spark.createDataFrame([], STEPS)
    network, history = N.BagNetwork(words, classes + 1), []

    def evaluate(epoch: int, weights: N.Weights) -> None:
        found = N.accuracy(held_out, network, weights, "token_ids", "split")
        history.extend((epoch, split, share) for split, share in sorted(found.items()))

    weights, log = N.train(train, network, "plot_id", "token_ids", size, epochs, seed=seed, after_epoch=evaluate)
    N.save_network(spark, network, weights, f"{path}/model")
    saved_table(spark.createDataFrame(history, "epoch int, split string, accuracy double"), f"{path}/accuracy")
    steps = saved_table(spark.createDataFrame(log, STEPS), f"{path}/steps")
    saved_table(steps.groupBy("epoch", F.floor(F.col("step") / 5).alias("block")).agg(
        F.avg("loss").alias("loss"), (F.sum("tokens") / F.sum("seconds")).alias("tokens_per_second")), f"{path}/throughput")
    return steps


def order_aware_genre_classifier(spark: SparkSession, base_dir: str, vector_file: str = "vectors_50d", dim: int = 50,
                                 size: int = 32, epochs: int = 12, seed: int = 42, more_than: int = 200, cap: int = 100,
                                 out_dir: str | None = None) -> DataFrame:
    """Genres of test plots, predicted from the vectors of their first 200 words
    in order: plot_id, ``label_id``, ``prediction``, ``scores`` and
    ``reversed_scores``, those of the same words read backwards.

    Of the weights after each epoch, those with the best accuracy on the valid
    plots are kept, the first of equals. They are saved under ``<out>/model`` and
    read back to predict. Without a frequent genre there are no rows."""
    path = out_dir or job_dir(spark, "order_aware_genre_classifier")
    data, vocabulary = genre_sequence_rows(spark, base_dir, more_than, cap, seed)
    data = materialize(data.select("plot_id", "split", "label_id", "length", "token_ids"))
    classes = data.agg(F.max("label_id")).first()[0]
    if classes is None:
        return spark.createDataFrame([], "plot_id long, label_id int, prediction int, scores array<double>, reversed_scores array<double>")
    vectors = accepted_vectors(spark, base_dir).where(F.col("vector_file") == vector_file)
    ordered = embed_sequences(data, align_vectors(vocabulary, vectors, dim, seed), "plot_id")
    data = saved_table(data.drop("token_ids", "length").join(
        ordered.select("plot_id", "length", F.flatten("vectors").alias("words")), "plot_id"), f"{path}/sequences")
    train, valid, test = (data.where(F.col("split") == s) for s in ("train", "valid", "test"))
    network, best = N.ConvolutionNetwork(dim, classes + 1), (-1.0, None)

    def choose(epoch: int, weights: N.Weights) -> None:
        nonlocal best
        share = N.accuracy(valid, network, weights, "words", "split").get("valid", 0.0)
        best = (share, weights) if share > best[0] else best

    N.train(train, network, "plot_id", "words", size, epochs, 0.005, seed, choose)
    N.save_network(spark, network, best[1], f"{path}/model")
    found = N.score(test.select("plot_id", "label_id", "words"), *N.load_network(spark, f"{path}/model"), "words", reverse=True)
    return found.select("plot_id", "label_id", SC.argmax(F.col("scores")).alias("prediction"), "scores", "reversed_scores")
