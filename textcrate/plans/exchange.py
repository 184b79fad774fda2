"""Exchange the plot corpus with other programs as CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from textcrate.plans.genre import plots
from textcrate.session import job_dir
from textcrate.sources.tables import FILM_PLOTS

TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "timestampFormat": TIME,
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_exchange_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``df`` as CSV files with a header. Text is always quoted, a quote
    inside it is doubled; null is an empty field and the empty string ``""``.
    A file whose fields hold line breaks is read by one task, so files stay
    at ``rows_per_file`` rows."""
    df.write.options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def read_exchange_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read files of :func:`write_exchange_csv` with their declared schema; a
    value that does not fit its type stops the job. The reader has one mark for
    null, here a random one, so that no text can be taken for it."""
    return (spark.read.schema(schema).options(**FORMAT, multiLine="true", mode="FAILFAST", emptyValue="",
                                              nullValue=uuid.uuid4().hex).csv(path))


def corpus_csv_exchange(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The distinct plot records, written as CSV and read back from it."""
    path = f"{out_dir or job_dir(spark, 'corpus_csv_exchange')}/csv"
    write_exchange_csv(plots(spark, base_dir), path)
    return read_exchange_csv(spark, path, FILM_PLOTS)
