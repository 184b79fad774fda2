"""Names found in plots against a plain search for every name."""

from __future__ import annotations

import random
import re

from conftest_shared import table_dir
from textcrate.plans import cast as C
from textcrate.plans.genre import plots


def search(names: list[str], texts: dict[int, str]) -> set:
    found = set()
    for name in names:
        pattern = re.compile(rf"(?<!\w)(?={re.escape(name)}(?!\w))")
        for i, text in texts.items():
            at = [m.start() for m in pattern.finditer(text)] if name in text else []
            if at:
                found.add((i, name, len(at), at[0]))
    return found


def test_names_match_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["Ann", "Lee", "Roe", "Léa", "O'Hara", "Jr.", "K.", "A_b", "....", "李", "x\ty", "(Ann)", "😀"]
    names = sorted({" ".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(80)} | {"Ann Lee Ann", "\\E.\\Q", "$1"})
    texts = {i: "".join(rng.choices([*parts, " ", " ", " ", ",", "s", "\n"], k=rng.randrange(60))) for i in range(300)}
    texts |= {900: "Ann Lee Roe met Ann Leeds.", 901: "", 902: "😀 Ann Lee Ann Lee Ann", 903: "a \\E.\\Q b", 904: "Ann Lee " * 9000}
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    got = C.names_in_texts(spark.createDataFrame([(n,) for n in names], "entity string"), rows, "id", "text")
    assert set(map(tuple, got.collect())) == search(names, texts)
    assert C.names_in_texts(spark.createDataFrame([], "entity string"), rows, "id", "text").count() == 0


def test_credited_names_in_plots(spark):
    for folder in ("sf0.001", "odd"):
        base = table_dir(folder)
        credits = {(r["plot_id"], r["entity"]) for r in C.mentions(spark, base).collect()}
        texts = {r["plot_id"]: r["plot"] for r in plots(spark, base, ["plot"]).collect()}
        got = C.cast_names_in_plots(spark, base).collect()
        assert {tuple(r)[:4] for r in got} == search(sorted({e for _, e in credits}), texts)
        assert all(r["credited"] == ((r["plot_id"], r["entity"]) in credits) for r in got) and len(got) > 20


def test_common_beginnings_are_not_search_keys(spark):
    names = ["Ann Lee", *(f"Ann Lee\nRoe{i} Poe" for i in range(50))]
    keys = C.search_keys(spark.createDataFrame([(n,) for n in names], "entity string")).collect()
    assert sorted(k["entity"] for k in keys) == sorted(names)
    assert [k["entity"] for k in keys if k["_key"] == "Ann Lee"] == ["Ann Lee"]
