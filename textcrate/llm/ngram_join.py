"""Near-duplicate documents: Jaccard similarity join on word n-grams.

Every text becomes a set of hashed n-grams of words. MinHash signatures are cut
into bands; documents that share a band are candidates. Band and row counts
follow from the similarity and the recall asked for. Candidates are then
compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.llm.common import keep_rows, load, mix64, text_hash
from textcrate.llm.links import link_classes, overlap, with_links
from textcrate.session import materialize

GRAM, SIMILARITY, RECALL = 5, 0.8, 0.999
BASE = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, most: int = 150) -> tuple[int, int]:
    """(bands, rows): the longest bands that still bring pairs at ``similarity``
    together with probability ``recall`` within ``most`` hash values."""
    best = (1, 1)
    for rows in range(1, most + 1):
        met = similarity ** rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - met)) if met < 1 else 1
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


class Shingler:
    """Sets of hashed word n-grams. Words are runs of letters and digits, with
    A-Z lower-cased; a text with fewer words than an n-gram is one gram."""

    def __init__(self, gram: int):
        self.gram = gram
        self.letter = np.zeros(256, bool)
        self.letter[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
        self.inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        """Powers of BASE and of its inverse modulo 2^64."""
        self.up, self.down = (np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size, x, np.uint64))))
                              for x in (BASE, self.inverse))

    def grams(self, text: str | None) -> np.ndarray:
        raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
        inside = np.concatenate(([False], self.letter[raw], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        if not len(first):
            return np.empty(0, np.uint64)
        if len(raw) >= len(self.up):
            self._grow(2 * len(raw))
        sums = np.concatenate(([np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.up[:len(raw)], dtype=np.uint64)))
        word = mix64((sums[last] - sums[first]) * self.down[first])
        size = min(self.gram, len(word))
        total = np.zeros(len(word) - size + 1, np.uint64)
        for k in range(size):
            total = total * BASE + word[k:len(word) - size + 1 + k]
        return np.unique(mix64(total + np.uint64(size)))


def signatures(docs: DataFrame, gram: int = GRAM, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``docs`` (doc_id, text) as items for linking: doc_id, text_key, row_key,
    a ``key`` for equal n-gram sets, their ``size`` and the bands as
    ``buckets``. A text without words has a null key and links with nothing."""
    bands, rows = choose_bands(similarity, recall)
    random = np.random.default_rng(9)
    factors = random.integers(1, 1 << 62, bands * rows, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(1, 1 << 62, bands, dtype=np.int64).astype(np.uint64)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(gram)
        for batch in batches:
            keys, sizes, buckets = [], [], []
            for text in batch["text"]:
                own = shingler.grams(text)
                sizes.append(len(own))
                if not len(own):
                    keys.append(None)
                    buckets.append(None)
                    continue
                keys.append(f"{int(own.sum(dtype=np.uint64)):016x}{int(mix64(own ^ BASE).sum(dtype=np.uint64)):016x}")
                least = np.min([(own[a:a + 2048, None] * factors).min(axis=0) for a in range(0, len(own), 2048)], axis=0)
                band = shifts.copy()
                for k in range(rows):
                    band = mix64(band + least[k * bands:(k + 1) * bands])
                buckets.append(band.view(np.int64))
            yield batch.drop(columns="text").assign(key=keys, size=sizes, buckets=buckets)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = text_hash("text")
    return docs.select("doc_id", key.alias("text_key"), F.xxhash64("doc_id", key).alias("row_key"), "text").mapInPandas(
        sign, f"doc_id {id_type}, text_key long, row_key long, key string, size int, buckets array<long>")


def link_documents(docs: DataFrame, gram: int = GRAM, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links between rows of ``docs`` (doc_id, text) whose n-gram sets have a
    Jaccard similarity of at least ``similarity``: doc_id, text_key,
    ``n_links``, ``component_id`` and ``first`` per row (see
    :func:`~textcrate.llm.links.with_links`)."""
    items = materialize(signatures(docs, gram, similarity, recall))

    def near(a: list[bytes], b: list[bytes]) -> np.ndarray:
        one, two = (np.array([len(x) // 8 for x in side], np.float64) for side in (a, b))
        both = overlap(a, b).astype(np.float64)
        return both >= similarity * (one[:, None] + two[None] - both) - 1e-9

    def payload(classes: DataFrame) -> DataFrame:
        @F.pandas_udf("binary")
        def grams(texts: pd.Series) -> pd.Series:
            shingler = Shingler(gram)
            return texts.map(lambda text: shingler.grams(text).tobytes())

        texts = docs.select("text", F.xxhash64("doc_id", text_hash("text")).alias("member"))
        # One plan at every size: a broadcast here would hold only while few documents have copies.
        return texts.join(classes.hint("shuffle_merge"), "member").select("key", grams(F.coalesce("text", F.lit(""))).alias("payload"))

    found = link_classes(items.where("key IS NOT NULL"), payload, near)
    return with_links(items.select("doc_id", "text_key", "row_key", "key"), found, "doc_id").drop("row_key", "key")


def find_near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, 0.8 or more."""
    found = link_documents(load(spark, base_dir, "documents"))
    return found.select("doc_id", "n_links", "component_id", F.col("first").alias("kept"))


def drop_near_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    return keep_rows(docs, link_documents(docs).where("first"))
