"""Classifiers that judge each film by what they learned from others."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.functions import scores as SC
from textcrate.operators import entities as E
from textcrate.operators import models as MD
from textcrate.operators import vocab as V
from textcrate.operators.folds import deal_folds
from textcrate.operators.labels import encode_labels
from textcrate.operators.ranking import global_rank
from textcrate.plans import genre as G
from textcrate.plans.cast import top_cast_chunk_keys, with_chunk_text
from textcrate.session import built_table, job_dir, materialize, saved_table

PARALLEL_FITS = 4
FEATURES = 1 << 14


def held_out_scores(rows: DataFrame, folds: int, path: str) -> DataFrame:
    """``rows`` (text, label_id, ``fold``) with ``scores``, a probability per
    label from a classifier of all other folds, in place of the text; null if
    those are empty. Term counts and each fold are written under ``path`` as they finish."""
    kept = [c for c in rows.columns if c != "text"]
    counts = built_table(rows.sparkSession, f"{path}/terms", lambda: MD.term_counts(rows, features=FEATURES))

    def run(fold: int) -> DataFrame:
        here, others = counts.where(F.col("fold") == fold), counts.where(F.col("fold") != fold)
        if MD.is_empty(others):
            return here.select(*kept, F.lit(None).cast("array<double>").alias("scores"))
        model = MD.fit_terms(others, max_iter=30, reg=1e-3, unit=True)
        return model.transform(here).select(*kept, vector_to_array("prob").alias("scores"))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        out, *more = pool.map(lambda fold: built_table(rows.sparkSession, f"{path}/{fold}", lambda: run(fold)), range(folds))
    for part in more:
        out = out.unionByName(part)
    return out


def cast_cross_validation(spark: SparkSession, base_dir: str, k: int = 10, folds: int = 5, seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """Every masked chunk of the ``k`` most credited names with the name that a
    classifier predicts for it which learned from other films only.

    All chunks of a plot share a ``fold``, and each name is spread evenly over
    the folds. A fold is predicted by a classifier of the other folds' chunks;
    ``prediction`` is null if they are empty. Accuracy per fold, and its mean
    (fold null), go to ``<out>/accuracy``. A rerun with the same ``out_dir`` fits
    only the folds that are missing."""
    path = out_dir or job_dir(spark, "cast_cross_validation")
    keys = top_cast_chunk_keys(spark, base_dir, k)
    dealt = keys.join(deal_folds(keys, "plot_id", "label_id", folds, seed), "plot_id")
    chunks = E.mask_entity(with_chunk_text(spark, base_dir, dealt), "text", "entity", mode="substring")
    chunks = saved_table(chunks.select("example_id", "plot_id", F.col("label_id").cast("int"), "fold", "text"), f"{path}/chunks")

    found = held_out_scores(chunks, folds, f"{path}/folds")
    out = found.select("example_id", "plot_id", "label_id", "fold", SC.argmax(F.col("scores")).cast("int").alias("prediction"))
    right = F.avg((F.col("prediction") == F.col("label_id")).cast("double")).alias("accuracy")
    each = out.groupBy("fold").agg(right)
    saved_table(each.unionByName(each.agg(F.lit(None).cast("int").alias("fold"), F.avg("accuracy").alias("accuracy"))), f"{path}/accuracy")
    return out


def suspect_labels(scored: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``scored`` (plot_id, label, label_id, scores) with ``suggested``, ``suspect``
    and ``rank``.

    A label's threshold is its mean score among the plots that carry it. Of the
    labels whose score reaches their threshold, the one with the largest score is
    suggested, the first of equals. A plot is suspect if that is not its own
    label; suspects are ranked by how much higher the suggested label scores."""
    scored = materialize(scored.withColumn("own", F.get("scores", F.col("label_id"))))
    means = scored.groupBy("label_id").agg(F.avg("own").alias("mean"))
    limits = means.agg(F.map_from_entries(F.collect_list(F.struct("label_id", "mean")))).scalar()
    names = dictionary.agg(F.map_from_entries(F.collect_list(F.struct("label_id", "label")))).scalar()
    entries = F.transform("scores", lambda s, i: F.struct(s.alias("score"), (-i).alias("order"), (s >= F.element_at("_limits", i)).alias("reached")))
    best = F.array_max(F.filter(entries, lambda e: e["reached"]))
    found = scored.withColumn("_limits", limits).withColumn("_best", best).withColumn("_id", -F.col("_best.order"))
    found = found.select("plot_id", "label", "scores", F.element_at(names, F.col("_id")).alias("suggested"),
                         F.coalesce(F.col("_id") != F.col("label_id"), F.lit(False)).alias("suspect"),
                         (F.col("own") - F.col("_best.score")).alias("_gap"))
    found = materialize(found)
    suspects = V.quantile_bucket(found.where("suspect").select("plot_id", "_gap"), "_gap")
    ranks = global_rank(suspects, ["_gap", "plot_id"], F.col("_qb"), rank_col="rank").select("plot_id", "rank")
    return found.drop("_gap").join(ranks, "plot_id", "left")


def likely_wrong_genres(spark: SparkSession, base_dir: str, more_than: int = 200, folds: int = 5, seed: int = 42,
                        out_dir: str | None = None) -> DataFrame:
    """Every plot of a frequent genre with the ``scores`` that a classifier of
    other plots gives it, a ``suggested`` genre, whether its ``label`` is
    ``suspect``, and the suspects' ``rank`` (see :func:`suspect_labels`)."""
    path = out_dir or job_dir(spark, "likely_wrong_genres")
    labelled = materialize(G.genre_rows(spark, base_dir, short=True).select("plot_id", "label"))
    dictionary = materialize(G.frequent_label_dictionary(labelled, more_than).select("label", F.col("label_id").cast("int")))
    rows = materialize(encode_labels(labelled, dictionary).select("plot_id", "label", "label_id"))
    dealt = rows.join(deal_folds(rows, "plot_id", "label_id", folds, seed), "plot_id")
    texts = G.with_plot_text(spark, base_dir, dealt, short=True).withColumnRenamed("plot", "text")
    return suspect_labels(held_out_scores(saved_table(texts, f"{path}/plots"), folds, f"{path}/folds"), dictionary).select(
        "plot_id", "label", "scores", "suggested", "suspect", "rank")
