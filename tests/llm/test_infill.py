"""Fill-in-the-middle examples against plain splitting, and their exact restoration."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from textcrate.llm import infill
from textcrate.llm.common import load


def cut(doc_id: int | None, text: str | None) -> tuple:
    """What a document becomes, by splitting it into all its units."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("density", [0.0, 0.0005, 0.05, 0.5, 0.999, 1.0])
def test_boundary_set_selects_every_member(density):
    marks = np.random.default_rng(1).random(200_000) < density
    marks[[0, -1]] = True
    places = np.flatnonzero(marks)
    assert (infill.BoundarySet(marks).select(np.arange(len(places))) == places).all()


def test_cuts_match_plain_splitting(spark):
    rng = random.Random(5)
    texts = [None, "", "a", "<", "one two", "x <P> y", "<S", "日本語 text é\r\n\0 end", "😀" * 70_000, "word " * 40_000, "<<P", "M>"]
    texts += ["".join(rng.choice("ab <>PSM.é😀") for _ in range(rng.randrange(60))) for _ in range(700)]
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate([*texts, *texts[:9]])]
    out = infill.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    got = out.withColumn("restored", infill.restore_text(out["output"], out["form"])).collect()
    assert sorted(repr((r["doc_id"], *r[1:6])) for r in got) == sorted(repr((i, *cut(i, t))) for i, t, _ in rows)
    assert sorted(r["restored"] for r in got) == sorted(t or "" for _, t, _ in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_digests_of_all_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = infill.infill_documents(spark, base)
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for r in load(spark, base, "documents").select("doc_id", "text").collect():
        *own, output = cut(*r)
        want.append(repr((r["doc_id"], *own, sha(output), sha(r["text"] or ""))))
    assert sorted(repr(tuple(r)) for r in got.collect()) == sorted(want)
