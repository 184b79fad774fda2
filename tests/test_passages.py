"""Shared passages against a search through all of them."""

from __future__ import annotations

import random

import numpy as np

from conftest_shared import table_dir
from textcrate.operators.passages import fingerprints, shared_passages
from textcrate.plans.splitfiles import parsed_lines, passage_leakage


def search(texts: list[tuple], size: int) -> dict:
    """Shared characters and first source of each text (id, group, level, text)."""
    held, out = {}, {}
    for i, group, level, text in texts:
        for at in range(len(text or "") - size + 1):
            held.setdefault((group, text[at:at + size]), []).append((level, i))
    for i, group, level, text in texts:
        covered, sources = set(), set()
        for at in range(len(text or "") - size + 1):
            own = {j for lower, j in held[group, text[at:at + size]] if lower < level}
            covered |= set(range(at, at + size)) if own else set()
            sources |= own
        if covered:
            out[i] = (len(covered), min(sources))
    return out


def test_shared_passages_match_a_full_search(spark):
    rng = random.Random(8)
    stock = ["".join(rng.choices("abcdé 😀", k=60)) for _ in range(6)]
    texts = []
    for i in range(250):
        parts = ["".join(rng.choices("abcdé 😀", k=rng.randrange(40))), rng.choice(stock)[rng.randrange(30):], rng.choice(stock)[:rng.randrange(60)]]
        texts.append((i, rng.choice("xy"), rng.randrange(3), "".join(parts)))
    texts += [(900 + i, "x", i % 3, t) for i, t in enumerate([None, "", "a" * 300, "a" * 90, "a" * 25, "ab" * 5000, "ba" * 40])]
    rows = spark.createDataFrame(texts, "line long, study string, level int, text string").repartition(5)
    got = {r["line"]: (r["shared"], r["source"]) for r in shared_passages(rows, "line", ["study"], 25).collect()}
    want = search(texts, 25)
    assert got == want and len(want) > 100
    assert shared_passages(rows.limit(0), "line", ["study"], 25).count() == 0


def test_every_passage_holds_a_fingerprint():
    text = "".join(random.Random(1).choices("ab c", k=900))
    at, _ = fingerprints(text, 50)
    assert all(((at >= k) & (at + 25 <= k + 50)).any() for k in range(len(text) - 49)) and len(at) < 200
    assert not len(fingerprints(text[:49], 50)[0]) and len(fingerprints(text[:50], 50)[0]) == 1


def test_leaking_lines(spark):
    base = table_dir("sf0.01")
    lines = parsed_lines(spark, base).where("split <> '' AND text IS NOT NULL").collect()
    level = {"train": 0, "valid": 1, "test": 2}
    want = search([(r["line_id"], (r["study"], r["masked"]), level[r["split"]], r["text"]) for r in lines], 200)
    got = passage_leakage(spark, base).collect()
    assert {r["line_id"]: (r["shared"], r["source_line_id"]) for r in got} == want and want
    assert np.all([200 <= r["shared"] <= r["length"] for r in got])
    assert passage_leakage(spark, table_dir("odd")).count() >= 0
