"""How the sources of a language differ in their words.

Each source's share of every frequent term is compared with the other sources
of its language, and with the language as a whole. All arithmetic is exact, in
billionths, so that reports of different runs can be compared.

The terms that set a source apart are few among many. A term ranks no higher
than another that occurs more often in the source, less often in the language,
and comes earlier in byte order. So a term with ``k`` such others is not among
the first ``k``: each partition keeps only its terms with fewer (its skyband),
the kept ones are merged in the same way, and only then ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcrate.llm.common import load
from textcrate.session import materialize

UNIT = 1_000_000_000

#: Terms and sources compared at once; rows gathered before their skyband is taken.
TERMS, SOURCES, HELD = 2048, 256, 200_000

#: Bytes of terms, which are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased; 0 for all others.
LOWERED = np.array([b if chr(b).islower() or b > 127 else b + 32 if chr(b).isupper() else 0 for b in range(256)], np.uint8)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences ``n`` and documents ``docs`` of every language, source and
    term in each batch of documents (lang, source, text)."""
    for batch in batches:
        lang, source = (batch[c].dictionary_encode() for c in ("lang", "source"))
        text = pc.binary_join_element_wise(batch["text"].cast(pa.large_string()), *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
        ends = np.frombuffer(text.buffers()[1], np.int64)[1:]
        raw = LOWERED[np.frombuffer(text.buffers()[2], np.uint8)[:ends[-1]]] if len(ends) else np.empty(0, np.uint8)
        edges = np.flatnonzero(np.diff(raw > 0, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        if not len(starts):
            continue
        offsets = np.concatenate(([0], np.cumsum(stops - starts)))
        terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[raw > 0])])
        terms = terms.dictionary_encode()
        doc = np.searchsorted(ends, starts, side="right")
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        size = len(terms.dictionary)
        held, times = np.unique((group[doc] * size + terms.indices.to_numpy()) * len(ends) + doc, return_counts=True)
        cells, first = np.unique(held // len(ends), return_index=True)
        group = cells // size
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(group // len(source.dictionary))),
             source.dictionary.take(pa.array(group % len(source.dictionary))),
             terms.dictionary.take(pa.array(cells % size)).cast(pa.string()),
             pa.array(np.add.reduceat(times, first)), pa.array(np.diff(first, append=len(held)))],
            ["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, source, term, ``n`` and ``lang_n`` (occurrences in the source and in
    the language) of terms in at least ``min_docs`` documents of the language.
    ``head`` marks one row of each term and language. Tasks count before they
    shuffle, so a frequent term comes once per batch and source."""
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return (counts.withColumns({"lang_n": F.sum("n").over(term), "_docs": F.sum("docs").over(term),
                                "head": F.col("source") == F.min("source").over(term)})
            .where(F.col("_docs") >= min_docs).select("lang", "source", "term", "n", "lang_n", "head"))


def share(count: Column, size: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths: 1 + UNIT (count + 2) / (size + 2 terms), rounded down."""
    whole = (count + 2).cast("decimal(20,0)") * F.lit(UNIT)
    return F.call_function("div", whole, (size + 2 * terms).cast("decimal(20,0)")) + 1


def skyband(more: np.ndarray, less: np.ndarray, order: np.ndarray, k: int, block: int = 256) -> np.ndarray:
    """Rows that fewer than ``k`` others dominate: with at least as large a
    ``more``, at most as large a ``less`` and a smaller ``order``. Rows are met
    after all that dominate them, so comparing with the kept ones is enough."""
    first = np.lexsort((order, less, -more))
    kept = np.empty(0, np.int64)
    for start in range(0, len(first), block):
        own = first[start:start + block]
        rivals = np.concatenate((kept, own))
        over = ((more[rivals, None] >= more[own]) & (less[rivals, None] <= less[own]) & (order[rivals, None] < order[own]))
        kept = np.concatenate((kept, own[over.sum(axis=0) < k]))
    return kept


def distinct_terms(terms: DataFrame, k: int) -> DataFrame:
    """The rows of ``terms`` (lang, source, term, n, lang_n) in the skyband of
    their source: first of each partition, then of each source as a whole."""
    def band(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts, ignore_index=True)
        order = pd.Series(np.argsort(np.argsort([t.encode("utf-8", "replace") for t in rows["term"]])))
        own = [at[skyband(*(c.to_numpy()[at] for c in (rows["n"], rows["lang_n"], order)), k)]
               for at in rows.groupby(["lang", "source"]).indices.values()]
        return rows.iloc[np.concatenate(own)]

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, most = [], 0, HELD
        for batch in batches:
            held.append(batch.astype({c: object for c in ("lang", "source", "term")}))
            size += len(batch)
            if size > most:
                held = [band(held)]
                size, most = len(held[0]), len(held[0]) + HELD
        if size:
            yield band(held)

    return terms.mapInPandas(keep, terms.schema).repartition("lang", "source").mapInPandas(keep, terms.schema)


def source_distances(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """lang, source, ``item`` (each other source of the language) and ``value``,
    their distance over all terms. Terms are compared in blocks, each with a row
    of every source; ``sizes`` has the sources with their ``none``, the share of
    a term that they lack."""
    blocks = F.greatest(F.ceil(F.col("vocabulary") / TERMS), F.lit(1)).cast("int")
    stripes = F.ceil(F.col("sources") / SOURCES).cast("int")
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    sides = sizes.withColumns({"blocks": blocks, "stripes": stripes})
    stripe = F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)).alias("stripe")
    here = terms.join(sides.select("lang", "source", "blocks", "stripes"), ["lang", "source"]).select(
        "lang", block.alias("block"), "source", "term", "p", stripe)
    every = sides.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "lang", "block", "source", "none", stripe)

    def compare(key: tuple, rows: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        names = pd.Index(sources["source"])
        at, words = pd.factorize(rows["term"])
        shares = np.tile(sources["none"].to_numpy(np.int64), (len(words), 1))
        shares[at, names.get_indexer(rows["source"])] = rows["p"]
        near = np.arange(int(key[2]) * SOURCES, min(len(names), (int(key[2]) + 1) * SOURCES))
        value = [((shares[:, a, None] - shares) ** 2 // (shares[:, a, None] + shares)).sum(axis=0) for a in near]
        a, b = np.repeat(near, len(names)), np.tile(np.arange(len(names)), len(near))
        return pd.DataFrame({"lang": key[0], "source": names[a], "item": names[b], "value": np.concatenate(value)})[a != b]

    keys = ["lang", "block", "stripe"]
    found = here.groupBy(*keys).cogroup(every.groupBy(*keys)).applyInPandas(
        compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Two reports on each source of each language in ``docs`` (text, lang,
    source), as rows of lang, source, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks the other sources of the language by distance, the
    farthest first. Part ``term`` has the ``top`` terms whose share in the source
    exceeds that in the language most. The distance of two shares p and q is
    (p - q)^2 / (p + q), rounded down. Terms count if at least ``min_docs``
    documents of the language hold them. A null text, lang or source counts as
    empty; repeated rows count each time; a source without terms has distances
    too. Other columns are ignored."""
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = materialize(kept_terms(docs, min_docs))
    own = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    whole = terms.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.count_if("head").alias("vocabulary"))
    sources = docs.select("lang", "source").distinct()
    count = F.count(F.lit(1)).over(Window.partitionBy("lang"))
    sizes = sources.join(own, ["lang", "source"], "left").join(whole, "lang", "left").na.fill(0).withColumn("sources", count)
    none = F.when(F.col("vocabulary") > 0, share(F.lit(0), F.col("size"), F.col("vocabulary"))).otherwise(0)
    sizes = materialize(sizes.withColumn("none", none))

    known = sizes.select("lang", "source", "size", "lang_size", "vocabulary")
    p = share(F.col("n"), F.col("size"), F.col("vocabulary"))
    q = share(F.col("lang_n"), F.col("lang_size"), F.col("vocabulary"))
    pairs = source_distances(terms.join(known, ["lang", "source"]).select("lang", "source", "term", p.alias("p")), sizes)
    leading = distinct_terms(terms.drop("head"), top).join(known, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q")
    apart = leading.select("lang", "source", F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
             for part, rows in (("pair", pairs), ("term", apart))]
    return parts[0].unionByName(parts[1].where(F.col("rank") <= top))


def compare_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all sources of all documents."""
    return audit_sources(load(spark, base_dir, "documents"))
