"""Long passages that texts have in common, found without comparing text pairs.

Every passage is hashed, but only where it can matter. First, a few fingerprints
are picked from each text: the smallest hash of short character sequences in
every stretch of neighbouring ones. Two texts with a common passage have one of
them in common too. Only passages around a common fingerprint are then hashed
whole and looked up, each once, however many texts hold it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textcrate.session import materialize, ship_by_value

#: Odd factors of two independent 64-bit hashes.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def sequence_hashes(text: str, size: int, base: int = BASES[0]) -> np.ndarray:
    """Hash of the ``size`` characters from each position of ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if len(codes) < size:
        return np.empty(0, np.int64)
    up, down = (np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(len(codes), x, np.uint64))))
                for x in (base, pow(base, -1, 1 << 64)))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(codes * up[:-1], dtype=np.uint64)))
    found = (sums[size:] - sums[:-size]) * down[:len(codes) - size + 1]
    found ^= found >> np.uint64(31)
    return (found * np.uint64(BASES[1])).view(np.int64)


def fingerprints(text: str, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of half as long sequences, at least one of which lies
    in every passage of ``passage`` characters; equal passages have equal ones."""
    hashes = sequence_hashes(text, passage // 2)
    stretch = passage - passage // 2 + 1
    if len(hashes) < stretch:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.unique(np.lib.stride_tricks.sliding_window_view(hashes, stretch).argmin(axis=1) + np.arange(len(hashes) - stretch + 1))
    return at, hashes[at]


def shared_passages(texts: DataFrame, id_col: str, groups: list[str], passage: int = 200) -> DataFrame:
    """Texts that share a passage of ``passage`` characters with a text of the
    same ``groups`` and a lower ``level`` (0, 1 or 2): id, ``shared`` (characters
    in such passages, each counted once) and ``source`` (the smallest id of a
    text of lower level with one of them).

    ``texts`` has the id, the groups, ``level`` and ``text``. Null and shorter
    texts share nothing. Ids must be unique."""
    ship_by_value(sys.modules[__name__])
    id_type = texts.schema[id_col].dataType.simpleString()

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fingerprints(t, passage) for t in batch["text"]]
            yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), [len(at) for at, _ in found]),
                                "place": np.concatenate([at for at, _ in found]), "hash": np.concatenate([h for _, h in found])})

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text, places in zip(batch["id"], batch["text"], batch["places"]):
                one, two = (sequence_hashes(text, passage, base) for base in BASES)
                near = np.zeros(len(one) + 1, np.int64)  # passages around a common fingerprint
                np.add.at(near, np.maximum(places - passage + passage // 2, 0), 1)
                np.add.at(near, np.minimum(places + 1, len(one)), -1)
                start = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                yield pd.DataFrame({"id": row, "start": start, "one": one[start], "two": two[start]})

    texts = texts.where(F.length("text") >= passage).withColumnRenamed(id_col, "id")
    known = texts.select("id", "level", *groups)
    marks = materialize(texts.select("id", "text").mapInPandas(pick, f"id {id_type}, place long, hash long").join(known, "id"))
    common = marks.groupBy(*groups, "hash").agg(F.min("level").alias("low"), F.max("level").alias("high")).where("low < high")
    places = marks.join(common, [*groups, "hash"], "left_semi").groupBy("id").agg(F.collect_list("place").alias("places"))
    passages = (texts.select("id", "text").join(places, "id").mapInPandas(look, f"id {id_type}, start long, one long, two long")
                .join(known, "id"))
    passages = materialize(passages)

    key = [*groups, "one", "two"]
    sources = passages.where("level < 2").groupBy(*key).agg(
        F.min(F.when(F.col("level") == 0, F.col("id"))).alias("first"), F.min("id").alias("any"))
    source = F.when(F.col("level") == 1, F.col("first")).otherwise(F.col("any"))
    held = passages.where("level > 0").join(sources, key).select("id", "start", source.alias("source")).where("source IS NOT NULL")
    after = F.lead("start").over(Window.partitionBy("id").orderBy("start"))
    fresh = F.least(F.coalesce(after - F.col("start"), F.lit(passage)), F.lit(passage))
    return held.withColumn("fresh", fresh).groupBy(F.col("id").alias(id_col)).agg(
        F.sum("fresh").alias("shared"), F.min("source").alias("source"))
