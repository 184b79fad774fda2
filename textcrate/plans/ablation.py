"""Compare the variants tried in the text logs of ablation experiments.

A log is a run of blocks. A title between bars, such as ``| WEIGHT DECAY |``,
opens a block and names its variant; one line per epoch follows. A log file is
read by one task, in order, with its lines reduced to what they say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcrate.session import job_dir
from textcrate.sources.tables import read_table, written_part

NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
EPOCH = (rf"^Epoch \[([0-9]+)\]: train loss ({NUMBER}|nan), train_acc: ({NUMBER})\s+"
         rf"val loss ({NUMBER}|nan), val accuracy ({NUMBER})$")
TITLE = r"^\|[\s\S]*[^-\s][\s\S]*\|$"
RULE = r"^\|?[-\s]*\|?$"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_ablation_lines(lines: DataFrame) -> DataFrame:
    """One row per line of ``ablation_log`` that is neither blank, a rule nor a
    title: its ``block`` (from 1), ``variant``, ``epoch``, losses and
    accuracies, and a ``reason`` where the line cannot be used."""
    said = lines.select("log_file", "line_no", "line_id", "line", _strip(F.col("line")).alias("_said"))
    in_order = Window.partitionBy("log_file").orderBy("line_no", "line_id")
    title = F.when(F.col("_said").rlike(TITLE), _strip(F.expr("substring(_said, 2, length(_said) - 2)")))
    rows = (said.withColumn("_title", title)
            .withColumn("block", F.count("_title").over(in_order).cast("int"))
            .withColumn("variant", F.last("_title", ignorenulls=True).over(in_order))
            .where(F.col("_title").isNull() & ~F.col("_said").rlike(RULE)))
    value = {name: F.regexp_extract("_said", EPOCH, k).try_cast(kind) for k, (name, kind) in enumerate(
        [("epoch", "int"), ("train_loss", "double"), ("train_accuracy", "double"), ("valid_loss", "double"),
         ("valid_accuracy", "double")], start=1)}
    reason = (F.when(F.col("epoch").isNull(), "not an epoch line")
              .when(F.col("block") == 0, "epoch before any title"))
    return rows.select("log_file", "line_no", "line_id", "line", "block", "variant",
                       *[c.alias(name) for name, c in value.items()]).withColumn("reason", reason)


def ablation_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per block with epochs: how many, the best validation accuracy and the
    first epoch that reached it, the gain over the file's first block, and the
    rank in the file. The last line of an epoch counts. Parsed epochs are
    written under ``<out>/table=epochs``, unusable lines with their reason under
    ``<out>/table=quarantine``."""
    rows = parse_ablation_lines(read_table(spark, base_dir, "ablation_log"))
    path = out_dir or job_dir(spark, "ablation_report")
    table = F.when(F.col("reason").isNull(), F.lit("epochs")).otherwise(F.lit("quarantine"))
    rows.withColumn("table", table).write.mode("errorifexists").partitionBy("table").parquet(path)
    epochs = written_part(spark, path, rows.schema, "epochs").groupBy("log_file", "block", "variant", "epoch").agg(
        F.max(F.struct("line_no", "line_id", "valid_accuracy", "train_accuracy")).alias("last"))
    blocks = epochs.groupBy("log_file", "block", "variant").agg(
        F.count(F.lit(1)).alias("epochs"),
        F.max(F.struct("last.valid_accuracy", -F.col("epoch"), "epoch", "last.train_accuracy")).alias("best"))
    best = F.col("best.valid_accuracy")
    own = Window.partitionBy("log_file")
    return blocks.select(
        "log_file", "block", "variant", "epochs", best.alias("best_accuracy"), F.col("best.epoch").alias("best_epoch"),
        F.col("best.train_accuracy").alias("train_accuracy"),
        (best - F.first(best).over(own.orderBy("block"))).alias("gain"),
        F.rank().over(own.orderBy(best.desc())).alias("rank"))


ABLATION_REPORT_SQL = rf"""
WITH said AS (SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM ablation_log),
titled AS (
  SELECT *, CASE WHEN regexp_matches(s, '{TITLE}')
                 THEN regexp_replace(substring(s, 2, length(s) - 2), '^\s+|\s+$', '', 'g') END AS title
  FROM said),
placed AS (
  SELECT *, count(title) OVER w AS block, last_value(title IGNORE NULLS) OVER w AS variant,
         regexp_extract(s, '{EPOCH}', ['e', 'train_loss', 'ta', 'valid_loss', 'va']) AS f
  FROM titled WINDOW w AS (PARTITION BY log_file ORDER BY line_no, line_id ROWS UNBOUNDED PRECEDING)),
epochs AS (
  SELECT log_file, block, variant, CAST(f.e AS INTEGER) AS epoch, CAST(f.ta AS DOUBLE) AS ta, CAST(f.va AS DOUBLE) AS va
  FROM placed WHERE block > 0 AND f.e <> ''
  QUALIFY row_number() OVER (PARTITION BY log_file, block, f.e::INTEGER ORDER BY line_no DESC, line_id DESC) = 1),
best AS (
  SELECT *, count(*) OVER (PARTITION BY log_file, block) AS epochs FROM epochs
  QUALIFY row_number() OVER (PARTITION BY log_file, block ORDER BY va DESC, epoch) = 1)
SELECT log_file, CAST(block AS INTEGER) AS block, variant, epochs, va AS best_accuracy, epoch AS best_epoch,
       ta AS train_accuracy, va - first_value(va) OVER (PARTITION BY log_file ORDER BY block) AS gain,
       CAST(rank() OVER (PARTITION BY log_file ORDER BY va DESC) AS INTEGER) AS rank
FROM best
"""
