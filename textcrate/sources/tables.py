"""Declared schemas and readers for the corpus and experiment-log tables.

Every read names its columns and types up front: nothing is inferred, a
renamed or retyped column fails loudly, and Catalyst can prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILM_PLOTS = T.StructType([
    T.StructField("plot_id", T.LongType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("director", T.StringType()),
    T.StructField("cast_list", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("plot", T.StringType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LABELLED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("label_raw", T.StringType()),
    T.StructField("text", T.StringType()),
])

WORD_VECTORS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("vector_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

EPOCH_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("study_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("chunk_size", T.IntegerType()),
    T.StructField("masked", T.BooleanType()),
    T.StructField("embedding_dim", T.IntegerType()),
    T.StructField("hidden_dim", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("run_no", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("epoch_seconds", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

STEP_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("examples", T.IntegerType()),
    T.StructField("tokens", T.LongType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("step_seconds", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

PREDICTION_SCORES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("example_id", T.StringType()),
    T.StructField("label_id", T.IntegerType()),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("scored_at", T.TimestampType()),
])

ABLATION_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "film_plots": FILM_PLOTS,
    "short_plots": FILM_PLOTS,
    "labelled_lines": LABELLED_LINES,
    "word_vectors": WORD_VECTORS,
    "epoch_log": EPOCH_LOG,
    "step_log": STEP_LOG,
    "prediction_scores": PREDICTION_SCORES,
    "ablation_log": ABLATION_LOG,
}


# Header names of the public plot-corpus CSV file, in file order, and the
# film_plots column each one fills.
CORPUS_CSV_COLUMNS = {
    "Release Year": "release_year",
    "Title": "title",
    "Origin/Ethnicity": "origin",
    "Director": "director",
    "Cast": "cast_list",
    "Genre": "genre",
    "Wiki Page": "page_url",
    "Plot": "plot",
}


def read_corpus_csv(spark: SparkSession, path: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Read plot-corpus CSV files with a header into the ``film_plots`` layout.

    Quoted fields may hold commas, doubled quotes and line breaks, so files
    are parsed in multi-line mode; such a file cannot be split, so a large
    corpus should arrive as many files (one task each). Columns are matched
    by header name (``columns`` maps header to table column) and read as
    text; the release year becomes an int. ``plot_id`` is a 64-bit hash of
    the whole record, so verbatim copies share an id. The files carry no
    edit or arrival times, so ``edited_at`` and ``ingested_at`` are null.
    """
    mapping = columns or CORPUS_CSV_COLUMNS
    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("quote", '"').option("escape", '"').option("inferSchema", "false")
           .csv(path))
    fields = {dst: F.col(f"`{src}`") for src, dst in mapping.items()}
    typed = {name: (fields[name].try_cast("int") if name == "release_year" else fields[name])
             if name in fields else F.lit(None)
             for name in FILM_PLOTS.names if name != "plot_id"}
    record = [fields[d] for d in mapping.values()]
    return raw.select(F.xxhash64(*record).alias("plot_id"),
                      *[c.cast(FILM_PLOTS[name].dataType).alias(name) for name, c in typed.items()])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def distinct_plots(plots: DataFrame, cols=None) -> DataFrame:
    """Collapse verbatim repeats of plot records, keeping ``plot_id`` and
    ``cols`` (names or column expressions; all columns when omitted).

    Records that share a ``plot_id`` are copies of one record, so one row per
    ``plot_id`` is exactly the distinct records. De-duplicating on the key
    alone, rather than on every column, lets Catalyst prune each consumer's
    unused columns below the shuffle: a branch that needs only ids and labels
    (class counts, rank buckets) reads and moves just those columns, and only
    the branch that needs the plot text ever reads it. Row filters applied
    before this call reach the Parquet scan. Rows are dealt out by ``plot_id``
    first: few repeat, and dropping repeats before the shuffle as well would
    sort all text twice.
    """
    if cols is not None:
        plots = plots.select("plot_id", *cols)
    return plots.repartition("plot_id").dropDuplicates(["plot_id"])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under a new ``path`` (never overwriting) and
    return the written table, read back with the same schema. Reading the
    files back cuts the lineage, so later stages and retries start from
    durable data instead of recomputing the whole plan."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def written_part(spark: SparkSession, path: str, schema: T.StructType, part: str) -> DataFrame:
    """Rows of the table at ``path``, which was written partitioned by a column
    ``table``, where that column is ``part``. A part that got no row has no
    folder of its own and reads as empty."""
    whole = T.StructType([*schema.fields, T.StructField("table", T.StringType())])
    return spark.read.schema(whole).parquet(path).where(F.col("table") == part).select(*schema.names)
