"""Jobs over the lines of the headerless ``label,text`` split files.

A file is named ``cast<study>_<chunk size>_[masked_]<train|valid|test>.csv``.
A line is valid when its label, trimmed of white space, is a digit string
with value 0-9 and its text is not null; other lines are quarantined with a
reason. Text is never altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcrate.operators import vocab as V
from textcrate.operators.passages import shared_passages
from textcrate.session import job_dir
from textcrate.sources.split_files import parse_lines
from textcrate.sources.tables import read_table, written_part

COLUMNS = ["line_id", "study", "chunk_size", "masked", "split", "line_no", "label_id", "text"]


def parsed_lines(spark: SparkSession, base_dir: str, single_digit: bool = False) -> DataFrame:
    return parse_lines(read_table(spark, base_dir, "labelled_lines"), single_digit)


def valid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_lines(spark, base_dir).where(F.col("reason").isNull())


def load_split_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed table of every valid line, partitioned by split, under
    ``<out>/lines/table=valid``; invalid lines go to
    ``<out>/lines/table=quarantine`` with their reason. One parse and one
    write produce both."""
    lines = parsed_lines(spark, base_dir)
    path = out_dir or job_dir(spark, "load_split_files")
    extra = [c for c in ("file_name", "label_raw", "reason") if c not in COLUMNS]
    table = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("table")
    lines.select(*COLUMNS, *extra, table).write.mode("errorifexists").partitionBy("table", "split").parquet(
        f"{path}/lines")
    return written_part(spark, f"{path}/lines", lines.select(*COLUMNS).schema, "valid")


LINES_SQL = r"""
WITH p AS (
  SELECT *, regexp_extract(file_name, '^cast([^_]*)_([0-9]+)_(masked_)?(train|valid|test)\.csv$',
                           ['study', 'size', 'm', 'split']) AS f,
         regexp_replace(label_raw, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS lt
  FROM labelled_lines),
valid AS (
  SELECT line_id, f.study AS study, TRY_CAST(f.size AS INTEGER) AS chunk_size, f.m <> '' AS masked, f.split AS split,
         line_no, TRY_CAST(lt AS INTEGER) AS label_id, text
  FROM p WHERE f.split <> '' AND regexp_full_match(lt, '[0-9]+')
           AND TRY_CAST(lt AS INTEGER) BETWEEN 0 AND 9 AND text IS NOT NULL)
"""

LOAD_SPLIT_FILES_SQL = LINES_SQL + "SELECT * FROM valid"


def split_label_coverage(spark: SparkSession, base_dir: str, expected: int = 10) -> DataFrame:
    """Lines per class in every split file, and whether the file holds all
    ``expected`` classes."""
    keys = ["study", "chunk_size", "masked", "split"]
    per_class = valid_lines(spark, base_dir).groupBy(*keys, "label_id").agg(F.count(F.lit(1)).alias("lines"))
    labels = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return per_class.select(*keys, "label_id", "lines", labels.alias("labels"),
                            (labels == expected).alias("complete"))


SPLIT_LABEL_COVERAGE_SQL = LINES_SQL + """,
c AS (SELECT study, chunk_size, masked, split, label_id, count(*) AS lines FROM valid
      GROUP BY study, chunk_size, masked, split, label_id)
SELECT *, count(*) OVER w AS labels, count(*) OVER w = 10 AS complete
FROM c WINDOW w AS (PARTITION BY study, chunk_size, masked, split)
"""


def split_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts found in two or more splits of one study and masking."""
    lines = parsed_lines(spark, base_dir).where(
        (F.col("split") != "") & F.col("text").isNotNull() & (F.col("text") != ""))
    agg = lines.groupBy("study", "masked", "text").agg(
        F.sort_array(F.collect_set("split")).alias("splits"), F.count(F.lit(1)).alias("lines"))
    return agg.where(F.size("splits") >= 2)


SPLIT_LEAKAGE_SQL = r"""
WITH p AS (
  SELECT regexp_extract(file_name, '^cast([^_]*)_([0-9]+)_(masked_)?(train|valid|test)\.csv$',
                        ['study', 'size', 'm', 'split']) AS f, text
  FROM labelled_lines WHERE text IS NOT NULL AND text <> '')
SELECT f.study AS study, f.m <> '' AS masked, text, list_sort(list_distinct(list(f.split))) AS splits,
       count(*) AS lines
FROM p WHERE f.split <> '' GROUP BY ALL HAVING count(DISTINCT f.split) >= 2
"""


def passage_leakage(spark: SparkSession, base_dir: str, min_chars: int = 200) -> DataFrame:
    """Valid and test lines that share a passage of ``min_chars`` characters with
    lines their model learned from: train lines, and for test lines valid ones
    too. ``length`` is the length of the text, ``shared`` the number of its
    characters in such passages, and ``source_line_id`` the first line with one
    of them. Lines are compared within a study and masking, whatever their label."""
    lines = parsed_lines(spark, base_dir).where((F.col("split") != "") & F.col("text").isNotNull()).select(
        "line_id", "study", "masked", "split", "text")
    level = F.when(F.col("split") == "train", 0).when(F.col("split") == "valid", 1).otherwise(2)
    found = shared_passages(lines.withColumn("level", level), "line_id", ["study", "masked"], min_chars)
    length = lines.select("line_id", "study", "masked", "split", F.length("text").alias("length"))
    return length.join(found, "line_id").select("line_id", "study", "masked", "split", "length", F.col("shared").cast("int"),
                                                F.col("source").alias("source_line_id"))


def cast_sequence_dataset(spark: SparkSession, base_dir: str, n: int = 200, min_count: int = 3,
                          expected: int = 10, out_dir: str | None = None) -> DataFrame:
    """Valid masked lines encoded as ``n`` ids with a per-study vocabulary
    built on train lines only. Writes the parsed lines once, partitioned into
    ``lines/table=quarantine`` (with a reason) and ``lines/table=valid``;
    every later step reads the valid part, so the raw lines are parsed once.
    Also writes ``coverage`` (all classes present per split?) and
    ``vocabulary`` (per study)."""
    lines = parsed_lines(spark, base_dir, single_digit=True).where(F.col("masked"))
    path = out_dir or job_dir(spark, "cast_sequence_dataset")
    kept = ["line_id", "file_name", "line_no", "label_raw", "text", "reason", "study", "split", "label_id"]
    table = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("table")
    lines.select(*kept, table).write.mode("errorifexists").partitionBy("table").parquet(f"{path}/lines")
    written = written_part(spark, f"{path}/lines", lines.select(*kept).schema, "valid")
    valid = written.select("line_id", "study", "split", "label_id", "text")
    coverage = valid.groupBy("study", "split").agg(F.count_distinct("label_id").alias("labels")).withColumn(
        "complete", F.col("labels") == expected)
    coverage.write.mode("errorifexists").parquet(f"{path}/coverage")
    counts = V.text_token_counts(valid.where(F.col("split") == "train"), "text", "line_id", ["study"])
    vocab = V.build_vocabulary(counts, "line_id", min_count, ["study"])
    vocab.write.mode("errorifexists").partitionBy("study").parquet(f"{path}/vocabulary")
    vocab = spark.read.schema("token string, token_id int, n long, study string").parquet(f"{path}/vocabulary")
    enc = V.encode_sequences(valid, "text", "line_id", vocab, n, groups=["study"])
    return valid.select("line_id", "study", "split", "label_id").join(enc, ["line_id", "study"]).select(
        "line_id", "study", "split", "label_id", "token_ids", "length")
