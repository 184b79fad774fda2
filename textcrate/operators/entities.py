"""Entity lists: explode, count, rank, attach documents, chunk and mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcrate.functions import text as X

# Cast values that mean "no cast".
CAST_SENTINELS = ("Unknown", "")


def has_cast(col: str = "cast_list"):
    """The entity list is present: not null, ``Unknown`` or empty."""
    return F.col(col).isNotNull() & ~F.col(col).isin(list(CAST_SENTINELS))


def with_cast(df: DataFrame, col: str = "cast_list") -> DataFrame:
    """Rows whose entity list is present."""
    return df.where(has_cast(col))


def explode_entities(df: DataFrame, col: str = "cast_list", id_col: str = "plot_id",
                     min_chars: int = 3) -> DataFrame:
    """One row per kept name: ``id_col``, 0-based ``position`` among the
    row's kept names in list order, and ``entity``."""
    return df.select(id_col, F.posexplode(X.split_names(F.col(col), min_chars)).alias("position", "entity"))


def entity_counts(mentions: DataFrame, id_col: str = "plot_id") -> DataFrame:
    """Mentions per name, distinct documents, and the smallest (id, position)
    mention. Partial aggregation absorbs a name that is in many documents."""
    agg = mentions.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(id_col).alias("plots"),
        F.min(F.struct(F.col(id_col).alias("i"), F.col("position").alias("p"))).alias("_first"))
    return agg.select("entity", "n", "plots", F.col("_first.i").alias(f"first_{id_col}"),
                      F.col("_first.p").cast("int").alias("first_position"))


def top_entities(counts: DataFrame, k: int = 10, id_col: str = "plot_id") -> DataFrame:
    """The ``k`` most mentioned names, ties to the earlier first mention;
    ``label_id`` is the 0-based rank. Runs as a distributed top-k
    (TakeOrderedAndProject); only ``k`` rows meet in the final window."""
    order = [F.desc("n"), F.col(f"first_{id_col}"), F.col("first_position")]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("label_id", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def entity_documents(mentions: DataFrame, top: DataFrame, docs: DataFrame,
                     id_col: str = "plot_id") -> DataFrame:
    """One row per mention of a top name with the document's columns.

    The narrow mention rows are cut to top names first (a broadcast of at most
    ``k`` rows), then joined to the documents on their id.
    """
    m = mentions.join(F.broadcast(top.select("entity", "label_id")), "entity")
    return m.join(docs, id_col)


def chunk_rows(df: DataFrame, text_col: str, size: int = 1000, out_col: str = "text") -> DataFrame:
    """One row per ``size``-character chunk (``chunk_no`` from 0) of texts
    longer than ``size``; the shorter tail is dropped."""
    src = F.col(text_col)
    exploded = df.where(F.length(src) > size).withColumn("chunk_no", F.explode(X.chunk_starts(src, size)))
    out = exploded.withColumn(out_col, X.chunk(src, F.col("chunk_no"), size))
    return out.drop(text_col) if text_col != out_col else out


def mask_entity(df: DataFrame, text_col: str = "text", entity_col: str = "entity",
                mode: str = "word", token: str = "UNK") -> DataFrame:
    """Replace each row's own name in its text by ``token`` (see
    :func:`textcrate.functions.text.mask`)."""
    return df.withColumn(text_col, X.mask(F.col(text_col), F.col(entity_col), mode, token))
