"""Shared helpers: table loading, word splitting, bounded samples, row filters."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word: a run of lower-case ASCII letters, digits and bytes of non-ASCII characters.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def load(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One Parquet table of ``base_dir``, all columns."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, with A-Z lower-cased; none for a null text."""
    return WORD.findall(text.encode("utf-8", "replace").lower()) if text else []


def crc_fold(key: Column | str, folds: int) -> Column:
    """Reproducible fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """A reproducible uniform sample of about ``max_rows`` rows (all rows of a
    smaller table), chosen by a hash of ``key`` in one filter. At most five
    standard deviations more than ``max_rows`` rows are to be expected."""
    share = min(1.0, max_rows / max(1, df.count()))
    cells = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(cells)) < int(share * cells)) if share < 1 else df


def text_hash(text: Column | str) -> Column:
    """Hash that tells rows with one id but different texts apart."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (doc_id, text_key as made by
    :func:`text_hash`), one row of each verbatim repeat, with the columns of
    ``docs``. Null ids match null ids."""
    names = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key")).distinct()
    keyed = docs.withColumn("_kept_text", text_hash("text"))
    found = keyed.join(names, keyed["doc_id"].eqNullSafe(names["_kept_id"])
                       & (keyed["_kept_text"] == names["_kept_key"]), "left_semi")
    again = Window.partitionBy("doc_id", "_kept_text").orderBy("doc_id")
    return found.withColumn("_kept_row", F.row_number().over(again)).where("_kept_row = 1").select(*docs.columns)


def mix64(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
