"""Jobs over class scores of final runs: predicted ids, wrong rows, pooled
confusion matrices, per-run and per-study accuracy, loss and Matthews
correlation, and random inspection samples.

Verbatim repeats of score rows count once. A run's study comes from the
epoch log. The prediction is the first index of the largest score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcrate.functions import scores as SC
from textcrate.functions.keys import order_key
from textcrate.operators import metrics as M
from textcrate.session import materialize
from textcrate.sources.tables import read_table


def score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_scores").distinct()


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows with non-null, non-empty scores and their prediction."""
    rows = score_rows(spark, base_dir).where(F.col("scores").isNotNull() & (F.size("scores") > 0))
    return M.with_prediction(rows)


def run_studies(spark: SparkSession, base_dir: str) -> DataFrame:
    """``run_id -> study_id`` from the epoch log (one row per run)."""
    return read_table(spark, base_dir, "epoch_log").groupBy("run_id").agg(F.min("study_id").alias("study_id"))


def study_predictions(rows: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    """Narrow ``(study_id, label_id, prediction, k)`` rows (``k`` the row's
    class count), materialised: the class grid and the cell counts both read
    them, and the score arrays are decoded once."""
    s = rows.join(run_studies(spark, base_dir), "run_id")
    return materialize(s.select("study_id", "label_id", "prediction", F.size("scores").alias("k")))


def argmax_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted id and class count of every distinct score row."""
    rows = score_rows(spark, base_dir)
    return rows.select("run_id", "example_id", "label_id", SC.argmax(F.col("scores")).alias("prediction"),
                       F.when(F.col("scores").isNotNull(), F.size("scores")).cast("int").alias("n_classes"))


ARGMAX_PREDICTIONS_SQL = """
SELECT run_id, example_id, label_id,
       CAST(CASE WHEN len(scores) > 0 THEN list_position(scores, list_max(scores)) - 1 END AS INTEGER) AS prediction,
       CAST(len(scores) AS INTEGER) AS n_classes
FROM (SELECT DISTINCT * FROM prediction_scores)
"""


def misclassified_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scored row whose prediction differs from its true class."""
    s = scored(spark, base_dir).where(F.col("prediction") != F.col("label_id"))
    return s.select("run_id", "example_id", "label_id", "prediction",
                    SC.score_at(F.col("scores"), F.col("label_id")).alias("true_score"),
                    F.array_max("scores").alias("top_score"))


MISCLASSIFIED_EXAMPLES_SQL = """
WITH s AS (SELECT *, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS prediction
           FROM (SELECT DISTINCT * FROM prediction_scores) WHERE len(scores) > 0)
SELECT run_id, example_id, label_id, prediction,
       CASE WHEN label_id >= 0 AND label_id < len(scores) THEN scores[label_id + 1] END AS true_score,
       list_max(scores) AS top_score
FROM s WHERE prediction <> label_id
"""


def pooled_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study, every (true, predicted) cell over its K classes with the
    count of pooled test rows and its share of the study's rows."""
    s = study_predictions(scored(spark, base_dir), spark, base_dir)
    classes = s.groupBy("study_id").agg(F.max("k").alias("k"))
    return M.confusion_cells(s, ["study_id"], classes)


POOLED_CONFUSION_MATRIX_SQL = """
WITH runs AS (SELECT run_id, min(study_id) AS study_id FROM epoch_log GROUP BY run_id),
s AS (SELECT r.study_id, p.label_id, CAST(list_position(p.scores, list_max(p.scores)) - 1 AS INTEGER) AS prediction,
             len(p.scores) AS k
      FROM (SELECT DISTINCT * FROM prediction_scores) p JOIN runs r USING (run_id) WHERE len(p.scores) > 0),
k AS (SELECT study_id, max(k) AS k FROM s GROUP BY study_id),
grid AS (SELECT study_id, CAST(unnest(range(k)) AS INTEGER) AS label_id FROM k),
cells AS (SELECT g.study_id, g.label_id, CAST(unnest(range(k.k)) AS INTEGER) AS prediction
          FROM grid g JOIN k USING (study_id)),
c AS (SELECT study_id, label_id, prediction, count(*) AS n FROM s GROUP BY ALL)
SELECT study_id, label_id, prediction, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY study_id) AS share
FROM cells LEFT JOIN c USING (study_id, label_id, prediction)
"""


def class_precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study and class, over the pooled test rows of all its final runs:
    support, predicted count, true positives, precision, recall and F1. The
    per-class view behind the pooled confusion matrix: which actors or
    genres the models confuse, and in which direction."""
    s = study_predictions(evaluable(spark, base_dir), spark, base_dir)
    classes = s.groupBy("study_id").agg(F.max("k").alias("k"))
    return M.per_class_scores(s, ["study_id"], classes)


CLASS_PRECISION_RECALL_SQL = """
WITH runs AS (SELECT run_id, min(study_id) AS study_id FROM epoch_log GROUP BY run_id),
s AS (SELECT r.study_id, p.label_id, CAST(list_position(p.scores, list_max(p.scores)) - 1 AS INTEGER) AS prediction,
             len(p.scores) AS k
      FROM (SELECT DISTINCT * FROM prediction_scores) p JOIN runs r USING (run_id)
      WHERE p.scores IS NOT NULL AND p.label_id >= 0 AND p.label_id < len(p.scores)),
k AS (SELECT study_id, max(k) AS k FROM s GROUP BY study_id),
grid AS (SELECT study_id, CAST(unnest(range(k)) AS INTEGER) AS label_id FROM k),
t AS (SELECT study_id, label_id, count(*) AS support, count(*) FILTER (WHERE prediction = label_id) AS tp
      FROM s GROUP BY ALL),
p AS (SELECT study_id, prediction AS label_id, count(*) AS predicted FROM s GROUP BY ALL),
c AS (SELECT study_id, label_id, coalesce(support, 0) AS support, coalesce(predicted, 0) AS predicted,
             coalesce(tp, 0) AS tp
      FROM grid LEFT JOIN t USING (study_id, label_id) LEFT JOIN p USING (study_id, label_id))
SELECT study_id, label_id, support, predicted, tp,
       CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
       CASE WHEN support > 0 THEN tp / support END AS recall,
       CASE WHEN support + predicted > 0 THEN 2.0 * tp / (support + predicted) END AS f1
FROM c
"""


def evaluable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored rows whose label is a valid index into their scores."""
    return scored(spark, base_dir).where(SC.valid_label(F.col("scores"), F.col("label_id")))


def study_matthews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled accuracy, mean cross-entropy and Matthews correlation per study."""
    s = evaluable(spark, base_dir).join(run_studies(spark, base_dir), "run_id")
    return M.classification_report(s, ["study_id"])


def transformer_eval_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, mean cross-entropy and Matthews correlation per scoring run."""
    r = M.classification_report(evaluable(spark, base_dir), ["run_id"])
    return r.select("run_id", F.col("rows").alias("n"), "accuracy", F.col("loss").alias("eval_loss"), "mcc")


REPORT_SQL = """
WITH s AS (
  SELECT {key} AS g, label_id, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS prediction,
         list_max(scores) + ln(list_sum(list_transform(scores, lambda x: exp(x - list_max(scores)))))
           - scores[label_id + 1] AS ce
  FROM (SELECT DISTINCT * FROM prediction_scores) p {join}
  WHERE scores IS NOT NULL AND label_id >= 0 AND label_id < len(scores)),
tot AS (SELECT g, count(*) AS s, count(*) FILTER (WHERE label_id = prediction) AS c, avg(ce) AS loss FROM s GROUP BY g),
t AS (SELECT g, label_id AS k, count(*) AS t FROM s GROUP BY ALL),
p AS (SELECT g, prediction AS k, count(*) AS p FROM s GROUP BY ALL),
tp AS (SELECT g, sum(coalesce(t, 0) * coalesce(p, 0)) AS tp, sum(coalesce(p, 0) * coalesce(p, 0)) AS pp,
              sum(coalesce(t, 0) * coalesce(t, 0)) AS tt
       FROM t FULL JOIN p USING (g, k) GROUP BY g)
SELECT g AS {name}, s AS {rows}, c / s AS accuracy, loss AS {loss},
       CASE WHEN (s * s - pp) * (s * s - tt) = 0 THEN 0.0
            ELSE (c * s - tp) / sqrt((s * s - pp) * (s * s - tt)) END AS mcc
FROM tot JOIN tp USING (g)
"""

STUDY_MATTHEWS_SQL = REPORT_SQL.format(
    key="r.study_id", name="study_id", rows="rows", loss="loss",
    join="JOIN (SELECT run_id, min(study_id) AS study_id FROM epoch_log GROUP BY run_id) r USING (run_id)")

TRANSFORMER_EVAL_REPORT_SQL = REPORT_SQL.format(key="run_id", name="run_id", rows="n", loss="eval_loss", join="")


def run_accuracy_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy per final run and the unweighted mean, minimum and
    maximum over its study's runs."""
    s = scored(spark, base_dir).join(run_studies(spark, base_dir), "run_id")
    per_run = s.groupBy("study_id", "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("prediction") == F.col("label_id")).cast("double")).alias("accuracy"))
    study = Window.partitionBy("study_id")
    return per_run.select("study_id", "run_id", "rows", "accuracy", F.avg("accuracy").over(study).alias("study_mean"),
                          F.min("accuracy").over(study).alias("study_min"),
                          F.max("accuracy").over(study).alias("study_max"))


RUN_ACCURACY_SUMMARY_SQL = """
WITH runs AS (SELECT run_id, min(study_id) AS study_id FROM epoch_log GROUP BY run_id),
s AS (SELECT r.study_id, p.run_id, p.label_id, list_position(p.scores, list_max(p.scores)) - 1 AS prediction
      FROM (SELECT DISTINCT * FROM prediction_scores) p JOIN runs r USING (run_id) WHERE len(p.scores) > 0),
pr AS (SELECT study_id, run_id, count(*) AS rows, avg(CASE WHEN prediction = label_id THEN 1.0 ELSE 0.0 END) AS accuracy
       FROM s GROUP BY ALL)
SELECT *, avg(accuracy) OVER w AS study_mean, min(accuracy) OVER w AS study_min, max(accuracy) OVER w AS study_max
FROM pr WINDOW w AS (PARTITION BY study_id)
"""


def inspect_sample(spark: SparkSession, base_dir: str, run_id: int | None = None, n: int = 10,
                   seed: int = 42) -> DataFrame:
    """``min(n, rows)`` distinct rows of one run drawn uniformly without
    replacement (the smallest run id when none is given), with truth beside
    prediction. A distributed top-k on a hash key, so only ``n`` rows meet."""
    rows = score_rows(spark, base_dir)
    chosen = F.lit(run_id) if run_id is not None else read_table(spark, base_dir, "prediction_scores").agg(F.min("run_id")).scalar()
    rows = rows.where(F.col("run_id") == chosen)
    key = order_key("inspect", seed, "run_id", "example_id", "label_id", F.to_json("scores"), "scored_at")
    picked = rows.withColumn("_key", key).orderBy("_key", "example_id", "scored_at").limit(n)
    pred = SC.argmax(F.col("scores"))
    return picked.select("run_id", "example_id", "label_id", pred.alias("prediction"),
                         (pred == F.col("label_id")).alias("correct"))
