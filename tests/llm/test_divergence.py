"""The audit of sources against plain counting."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np

from textcrate.llm import divergence
from textcrate.llm.common import load


def audit(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    """The whole report for rows of (text, lang, source), with Python's integers."""
    n, held, out = {}, {}, []
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        n.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        held.setdefault(lang, Counter()).update(set(terms))
    for lang, sources in n.items():
        kept = [t for t, docs in held[lang].items() if docs >= min_docs]
        def shares(counts):
            size = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (size + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        own = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for s, p in own.items():
            pair = [(o, sum(f(p[t], q[t]) for t in kept)) for o, q in own.items() if o != s]
            term = [(t, f(p[t], whole[t])) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                out += [(lang, s, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def made_up_rows(size: int = 400) -> list[tuple]:
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "É", "TO", "日", "𐐀", "ﬀ", "x-") for b in "abcdefgh"]
    rows = [(" ".join(rng.choices(words[rng.randrange(9):], k=rng.randrange(40))), rng.choice(["en", "de", None]),
             rng.choice(["a", "b", "é", "", None])) for _ in range(size)]
    return [*rows, *rows[:20], (None, "fr", "a"), ("", "fr", "b"), ("lone words", "it", None), ("ka " * 50_000, "en", "a")]


def test_audit_matches_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TERMS", 8)
    monkeypatch.setattr(divergence, "SOURCES", 2)
    monkeypatch.setattr(divergence, "HELD", 30)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int").repartition(7)
    for min_docs, top in ((10, 10), (1, 3)):
        got = sorted(map(tuple, divergence.audit_sources(docs, min_docs, top).collect()))
        assert got == audit(rows, min_docs, top)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_audit_of_all_documents(spark):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        got = divergence.compare_sources(spark, base)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        want = audit(load(spark, base, "documents").select("text", "lang", "source").collect(), 10, 10)
        assert sorted(map(tuple, got.collect())) == want


def test_skyband_keeps_rows_with_few_dominators():
    rng = np.random.default_rng(2)
    more, less, order = rng.integers(0, 30, 900), rng.integers(0, 30, 900), rng.permutation(900)
    over = (more[:, None] >= more) & (less[:, None] <= less) & (order[:, None] < order)
    assert set(divergence.skyband(more, less, order, 4)) == set(np.flatnonzero(over.sum(axis=0) < 4))
