"""Exact de-duplication by sorting content.

Sampled splitters deal the normalised texts out in content order, each
partition is sorted, and one pass compares every text with its neighbour. The
splitters hold a short head, a hash and the rank within the group, so they
stay small, and a large group of copies spreads over several partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcrate.llm.common import keep_rows, load, text_hash
from textcrate.session import materialize

SPACE = r"[\x20\x09-\x0D]+"


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the runs of equal texts in one sorted partition. Its first and its
    last row keep their text, to be compared with the neighbouring partitions."""
    run, nth, last, digest, held = TaskContext.get().partitionId() << 40, 0, None, "", None
    for batch in batches:
        runs, places, digests = [], [], []
        for text in batch["body"]:
            if text != last:
                run, nth, last = run + 1, -1, text
                digest = hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
            nth += 1
            runs.append(run)
            places.append(nth)
            digests.append(digest)
        if not runs:
            continue
        opening = batch["body"].iat[0] if held is None else None
        if held is not None:
            yield held
        held = batch.drop(columns="body").assign(run=runs, nth=places, text_sha256=digests, opening=None, closing=None)
        held.iloc[0, -2] = opening
    if held is not None:
        held.iloc[-1, -1] = last
        yield held


def _continued_runs(numbered: DataFrame) -> DataFrame:
    """(run, ``head``) for each partition's first run that goes on with the last
    text of the partition before: the run in which that text begins."""
    partition = F.shiftright("run", 40).alias("partition")
    opening = numbered.where("opening IS NOT NULL").select(partition, F.col("run").alias("first"), "opening")
    closing = numbered.where("closing IS NOT NULL").select(partition, F.col("run").alias("last"), "closing")
    order = Window.orderBy("partition")  # one narrow row per partition
    ends = opening.drop("opening").join(closing.drop("closing"), "partition")
    ends = materialize(ends.withColumns({c: F.lag(of).over(order) for c, of in
                                         (("before", "partition"), ("first_before", "first"), ("last_before", "last"))}))
    same = (opening.select("partition", "opening").join(ends.select("partition", "before"), "partition")
            .join(closing.select(F.col("partition").alias("before"), "closing"), "before")
            .where("opening = closing").select("partition", F.lit(True).alias("same")))
    known = F.when(F.col("same").isNull(), F.col("first")).when(F.col("first_before") < F.col("last_before"), F.col("last_before"))
    head = F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (ends.join(same, "partition", "left").withColumn("head", head).where("same")
            .select(F.col("first").alias("run"), "head"))


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``text_key`` (see
    :func:`~textcrate.llm.common.text_hash`), ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty. The longest original text stays, then the smallest
    doc_id, null ids last; of verbatim repeats, one row stays.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text_hash("text").alias("text_key"), F.char_length(text).alias("chars"),
                       F.regexp_replace(text, SPACE, "").alias("body"))
    key = [F.substring("body", 1, 24), F.xxhash64("body")]
    rank = [F.desc("chars"), F.asc_nulls_last("doc_id")]
    ranged = rows.repartitionByRange(*key, *rank).sortWithinPartitions(*key, "body", *rank)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbered = materialize(ranged.mapInPandas(
        _runs, f"doc_id {id_type}, text_key long, chars int, run long, nth long, text_sha256 string, "
               "opening string, closing string"))
    first = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "run")).alias("first")
    runs = numbered.groupBy("run").agg(F.count(F.lit(1)).alias("n"), first)
    runs = materialize(runs.join(_continued_runs(numbered), "run", "left").withColumn("head", F.coalesce("head", "run")))
    groups = runs.groupBy("head").agg(F.sum("n").alias("group_size"), F.min("first").alias("best"))
    by_run = runs.select("run", "head").join(groups, "head").drop("head")
    return (numbered.join(by_run, "run")
            .select("doc_id", "text_key", F.col("best.doc_id").alias("keep_id"), "group_size",
                    ((F.col("run") == F.col("best.run")) & (F.col("nth") == 0)).alias("kept"), "text_sha256"))


def find_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the one that stays."""
    return group_copies(load(spark, base_dir, "documents")).drop("text_key")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    return keep_rows(docs, group_copies(docs).where("kept"))
