"""Evaluation over prediction tables: argmax, accuracy, cross-entropy,
Matthews correlation and confusion matrices, grouped by any columns.

Everything is an aggregate over (group, class) tables, whose size is the
number of groups times classes, never the number of predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcrate.functions import scores as SC


def with_prediction(df: DataFrame, scores_col: str = "scores") -> DataFrame:
    """Add ``prediction``: first index of the largest score."""
    return df.withColumn("prediction", SC.argmax(F.col(scores_col)))


def classification_report(preds: DataFrame, by: Sequence[str], label_col: str = "label_id",
                          pred_col: str = "prediction", scores_col: str | None = "scores") -> DataFrame:
    """Per group: ``rows``, ``accuracy``, mean cross-entropy ``loss`` (when a
    scores column is given) and multiclass Matthews correlation ``mcc``
    (0 when its denominator is 0).

    One pass over the predictions: each row adds to two (group, class)
    cells, its true class (support, correct count, cross-entropy) and its
    predicted class, and every figure follows from that small table."""
    g = list(by)
    hit = (F.col(label_col) == F.col(pred_col)).cast("long")
    one, zero, none = F.lit(1).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("double")
    ce = SC.cross_entropy(F.col(scores_col), F.col(label_col)).cast("double") if scores_col else none
    parts = F.array(
        F.struct(F.col(label_col).cast("int").alias("k"), one.alias("t"), zero.alias("p"), hit.alias("c"),
                 ce.alias("ce"), ce.isNotNull().cast("long").alias("nce")),
        F.struct(F.col(pred_col).cast("int").alias("k"), zero.alias("t"), one.alias("p"), zero.alias("c"),
                 none.alias("ce"), zero.alias("nce")))
    cells = preds.select(*g, F.inline(parts)).groupBy(*g, "k").agg(
        F.sum("t").alias("_t"), F.sum("p").alias("_p"), F.sum("c").alias("_c"),
        F.sum("ce").alias("_ce"), F.sum("nce").alias("_nce"))
    t, p = F.col("_t").cast("double"), F.col("_p").cast("double")  # products of longs can overflow
    j = cells.groupBy(*g).agg(
        F.sum("_t").alias("rows"), F.sum("_c").alias("_c"), F.sum("_ce").alias("_ce"), F.sum("_nce").alias("_nce"),
        F.sum(t * p).alias("_tp"), F.sum(p * p).alias("_pp"), F.sum(t * t).alias("_tt"))
    s = F.col("rows").cast("double")
    c = F.col("_c").cast("double")
    den = (s * s - F.col("_pp")) * (s * s - F.col("_tt"))
    mcc = F.when(den == 0, F.lit(0.0)).otherwise((c * s - F.col("_tp")) / F.sqrt(den))
    cols = [*g, "rows", (c / s).alias("accuracy")]
    if scores_col:
        cols.append(F.try_divide(F.col("_ce"), F.col("_nce")).alias("loss"))
    return j.select(*cols, mcc.alias("mcc"))


def confusion_cells(preds: DataFrame, by: Sequence[str], classes: DataFrame, label_col: str = "label_id",
                    pred_col: str = "prediction") -> DataFrame:
    """Every (true, predicted) cell of each group's classes with its count
    ``n`` (zeros included) and ``share`` of the group's rows (the grand
    total, not the row total). ``classes`` has one row per group with
    ``k``, the number of classes."""
    g = list(by)
    counts = preds.groupBy(*g, F.col(label_col).alias("label_id"), F.col(pred_col).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = (classes.select(*g, F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("label_id"), "k")
            .select(*g, "label_id", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("prediction")))
    cells = grid.join(counts, [*g, "label_id", "prediction"], "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy(*g))
    return cells.select(*g, F.col("label_id").cast("int"), F.col("prediction").cast("int"),
                        F.col("n").cast("long"), F.try_divide(F.col("n"), total).alias("share"))


def per_class_scores(preds: DataFrame, by: Sequence[str], classes: DataFrame, label_col: str = "label_id",
                     pred_col: str = "prediction") -> DataFrame:
    """Per group and class ``label_id`` (0 to ``k - 1``, ``k`` from
    ``classes``, one row per group): ``support`` (true rows), ``predicted``,
    true positives ``tp``, and ``precision``, ``recall`` and ``f1`` (null
    where their denominator is 0).

    Each row adds to two cells, its true class and its predicted class, in
    one partial-plus-final aggregate."""
    g = list(by)
    hit = (F.col(label_col) == F.col(pred_col)).cast("long")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    parts = F.array(
        F.struct(F.col(label_col).cast("int").alias("label_id"), one.alias("t"), zero.alias("p"), hit.alias("h")),
        F.struct(F.col(pred_col).cast("int").alias("label_id"), zero.alias("t"), one.alias("p"), zero.alias("h")))
    counts = preds.select(*g, F.inline(parts)).groupBy(*g, "label_id").agg(
        F.sum("t").alias("support"), F.sum("p").alias("predicted"), F.sum("h").alias("tp"))
    grid = classes.select(*g, F.explode(F.sequence(F.lit(0), (F.col("k") - 1).cast("int"))).alias("label_id"))
    cells = grid.join(counts, [*g, "label_id"], "left").fillna(0, ["support", "predicted", "tp"])
    tp, sup, pred = F.col("tp"), F.col("support"), F.col("predicted")
    return cells.select(
        *g, "label_id", sup.cast("long").alias("support"), pred.cast("long").alias("predicted"),
        tp.cast("long").alias("tp"),
        F.when(pred > 0, tp / pred).alias("precision"),
        F.when(sup > 0, tp / sup).alias("recall"),
        F.when(sup + pred > 0, 2.0 * tp / (sup + pred)).alias("f1"))
