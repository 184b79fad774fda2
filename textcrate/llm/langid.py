"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranked list of its most frequent n-grams. A
document goes to the language whose profile is nearest in out-of-place
distance: the summed difference between the ranks of the document's most
frequent n-grams and their ranks in the profile, with the profile's length for
n-grams it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textcrate.llm.common import crc_fold, load

PROFILE = 300
UNKNOWN = "und"


#: N-grams are hashed to codes below this.
CODES = 1 << 18

#: Odd factors that spread the code points at each place of an n-gram, and the length of the n-gram.
SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point that is a letter or a mark on one, to itself; the others, separators, to 0."""
    points = np.arange(0x40000, dtype=np.uint32)
    return np.where([category(chr(p))[0] in "LM" for p in points], points, 0).astype(np.uint32)


def gram_codes(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three characters of a lower-cased text;
    runs of separators count as one."""
    letters = _letters()
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    s = np.concatenate(([0], letters[np.minimum(points, len(letters) - 1)], [0])).astype(np.uint32)
    s = s[np.concatenate(([True], (s[1:] != 0) | (s[:-1] != 0)))]
    one = s * SPREAD[0]
    two = one[:-1] + s[1:] * SPREAD[1]
    three = two[:-1] + s[2:] * SPREAD[2]
    return np.concatenate((one[s != 0], two + SPREAD[3], three + SPREAD[3] * np.uint32(2))) >> np.uint32(14)


def top_grams(text: str, size: int = PROFILE) -> np.ndarray:
    """The most frequent n-gram codes, most frequent first, ties by code."""
    codes, n = np.unique(gram_codes(text), return_counts=True)
    return codes[np.argsort(-n, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """Profiles of every non-null ``lang`` of ``docs`` (text, lang): one row
    per (lang, gram) with its ``rank`` from 0. All texts count. Each task adds
    up its n-grams, so a language of any size reaches the shuffle as at most
    one row per n-gram and task."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pd.DataFrame]:
            for lang, n in sums.items():
                seen = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "gram": seen, "n": n[seen]})
            sums.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in sums:
                    if len(sums) >= 64:
                        yield from flush()
                    sums[lang] = np.zeros(CODES, np.int64)
                codes, n = np.unique(gram_codes(text), return_counts=True)
                sums[lang][codes] += n
        yield from flush()

    counted = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
               .mapInPandas(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counted.withColumn("rank", F.row_number().over(best) - 1)
            .where(F.col("rank") < size).select("lang", "gram", "rank"))


def language_of(profiles: DataFrame, size: int = PROFILE):
    """A function of a text column that returns (lang, score).

    ``profiles`` holds at most ``size`` rows per language, so it is sent to
    every task. ``score`` is the lead over the second nearest language as a
    share of its distance, 0 to 1. A text that is null or has no letter gets
    ``und`` and 0; any other text gets null and 0 when nothing was learned.
    Equal distances go to the alphabetically first language.
    """
    rows = profiles.collect()
    langs = sorted({r["lang"] for r in rows})
    grams = sorted({r["gram"] for r in rows})
    column = np.full(CODES, len(grams), np.int32)
    column[grams] = np.arange(len(grams))
    ranks = np.full((len(langs), len(grams) + 1), -1, np.int32)
    for r in rows:
        ranks[langs.index(r["lang"]), column[r["gram"]]] = r["rank"]

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if text is None or not any(map(str.isalpha, text)):
                out.append((UNKNOWN, 0.0))
                continue
            if not langs:
                out.append((None, 0.0))
                continue
            own = column[top_grams(text, size)]
            known = ranks[:, own]
            apart = np.where(known < 0, size, np.abs(known - np.arange(len(own)))).sum(axis=1)
            best = int(np.argmin(apart))
            second = np.delete(apart, best).min() if len(langs) > 1 else size * len(own)
            out.append((langs[best], float((second - apart[best]) / second) if second else 0.0))
        return pd.DataFrame(out, columns=["lang", "score"])

    return nearest


def identify(docs: DataFrame, profiles: DataFrame, size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of its ``text`` (columns of
    these names are replaced); see :func:`language_of`. Without profiles, every
    text is ``und``."""
    return (docs.withColumn("_found", language_of(profiles, size)("text"))
            .withColumn("lang_pred", F.coalesce("_found.lang", F.lit(UNKNOWN))).withColumn("score", F.col("_found.score"))
            .drop("_found"))


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document. Profiles are learned from three
    quarters of the labelled documents; ``held_out`` marks the others."""
    docs = load(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc_fold("doc_id", 4) == 2
    profiles = learn_profiles(docs.where(F.coalesce(~held_out, F.lit(True))))
    return (identify(docs.select("doc_id", "text"), profiles)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``docs`` without the documents that have no language: null texts and
    texts without a letter. Profiles come from the documents' own labels; without
    any label, the other texts stay all the same."""
    found = language_of(learn_profiles(docs))("text")
    return docs.withColumn("_found", found).where(~F.col("_found.lang").eqNullSafe(UNKNOWN)).select(*docs.columns)
