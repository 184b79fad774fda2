"""Corpus-wide operators against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from textcrate.llm import chat, exact, lattice, links, mixing, ngram_join, packing
from textcrate.llm.common import words
from textcrate.llm.tokens import WordTokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, run string, nth int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "", 0) for i, t in texts], DOCS)


def test_exact_copies(spark):
    docs = documents(spark, [(1, "a b"), (2, "a  b"), (3, "ab"), (4, "A b"), (5, None), (6, ""), (7, " \t"), (8, "x"),
                             (8, "x"), (None, "x"), (9, "é" * 9000), (10, "é" * 9000)])
    got = exact.group_copies(docs).collect()
    by_id = {r["doc_id"]: r for r in got if r["doc_id"] not in (8, None)}
    assert len(got) == 12
    assert {by_id[i]["keep_id"] for i in (1, 2, 3)} == {2} and by_id[4]["group_size"] == 1
    assert {by_id[i]["keep_id"] for i in (5, 6, 7)} == {7} and by_id[10]["keep_id"] == 9
    assert [r["kept"] for r in got if r["doc_id"] in (8, None)].count(True) == 1
    left = exact.drop_copies(spark, docs, "")
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [2, 4, 7, 8, 9]


@pytest.mark.parametrize("partitions", [1, 40])
def test_copies_are_joined_across_partitions(spark, partitions):
    rng = random.Random(partitions)
    texts = [(i, rng.choice(["one text", "one  text", "other", "a" * 30 + "x", "a" * 30 + "y", "", None, f"lone {i}"])) for i in range(400)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = exact.group_copies(documents(spark, texts)).drop("text_key").collect()
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    groups: dict[str, list] = {}
    for i, text in texts:
        groups.setdefault((text or "").replace(" ", ""), []).append((-len(text or ""), i))
    want = {i: (min(own)[1], len(own), i == min(own)[1], hashlib.sha256(body.encode()).hexdigest())
            for body, own in groups.items() for _, i in own}
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want and len(got) == 400


def test_near_copies_match_brute_force(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(400)}" for _ in range(rng.choice((6, 40, 120)))] for _ in range(12)]
    texts = [(None, None), (900, ""), (901, "!!"), (902, "one two"), (903, "One, two!")]
    for i in range(90):
        own = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = f"new{rng.randrange(9)}"
        texts.append((i, " ".join(own)))
    sets = [(i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set()) for i, t in texts]
    want = {i: sum(bool(a) and len(a & b) >= 0.8 * len(a | b) for _, b in sets) - bool(a) for i, a in sets}
    got = ngram_join.link_documents(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == want
    kept = ngram_join.drop_near_documents(spark, documents(spark, texts), "")
    assert kept.count() == len({r["component_id"] for r in got})


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in links.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}


@pytest.mark.parametrize("blocks", [2, 3])
def test_near_vectors_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(links, "BLOCK_ITEMS", 7)  # several blocks, so that pairs across blocks count too
    rng = np.random.default_rng(2)
    x = rng.standard_normal((8, 16)).repeat(12, axis=0) + 0.25 * rng.standard_normal((96, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, x[0].tolist(), None), (205, [], 0)]
    got = {r["vec_id"]: r for r in lattice.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), blocks=blocks).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(96)[:, None] % 2 == np.arange(96) % 2)
    found = sum(got[i]["n_links"] for i in range(96))
    assert all(got[i]["n_links"] <= near[i].sum() - 1 for i in range(96)) and found >= 0.9 * (near.sum() - 96) > 0
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(200, 206))


def test_chance_meetings_are_compared_bucket_by_bucket(spark):
    # A chain of buckets with two items each, which only chance holds together; 0 and 3, 3 and 6, ... are similar.
    items = [(f"{i:04d}", 1, [i, i + 1, 7000 + i - i % 6], i) for i in range(600)]
    items = spark.createDataFrame(items, "key string, size int, buckets array<long>, row_key long")
    units = links.candidate_units(items).collect()
    assert len(units) == 600 and max(len(r["units"]) for r in units) == 3

    def similar(a, b):
        x, y = (np.array([int(v) for v in side]) for side in (a, b))
        return np.abs(x[:, None] - y) == 3

    found = links.link_classes(items, lambda c: c.selectExpr("key", "cast(key as binary) as payload"), similar).collect()
    assert {r["key"]: (r["links"], r["component"]) for r in found} == {
        f"{i:04d}": (1, f"{i - i % 6 + i % 3:04d}") for i in range(600)}


def test_tokens_equal_the_tokenizer_library():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        coder = WordTokenizer(file.read())
    for text in ("It's they'll WE'VE 12.5kg a_b--c \t x²½ªº«q»", "", "  ", "ÀÉÎß÷×µ¿", "naïve “quotes” … 5€", "日本語 и русский",
                 "a<|endoftext|>b", "é ­ x\x1fy", "İI"):
        assert coder.encode(text).tolist() == coder.full.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("counts", [{}, {1: 5000}, {2048: 3}, {1025: 9, 1023: 4, 600: 11, 7: 90}])
def test_plan_places_every_piece_once(counts):
    bins = packing.plan_packing(counts)
    ranks = Counter((length, rank + k) for n, items in bins for length, rank, _ in items for k in range(n))
    assert ranks == Counter({(length, k): 1 for length, n in counts.items() for k in range(n)})
    for _, items in bins:
        assert [i[2] for i in items] == [sum(x[0] for x in items[:k]) for k in range(len(items))]
        assert sum(i[0] for i in items) <= 2048
    lengths = Counter(counts)
    open_room = []
    for length in sorted(lengths.elements(), reverse=True):
        fits = [r for r in open_room if r >= length]
        if fits:
            open_room.remove(min(fits))
        open_room.append((min(fits) if fits else 2048) - length)
    assert sum(n for n, _ in bins) <= max(len(open_room), 1.05 * len(open_room))


def test_packed_pieces_restore_the_documents(spark):
    texts = [(i, "lorem ipsum dolor " * (1 + 37 * i % 900)) for i in range(40)] + [(3, "again"), (50, None), (51, "")]
    rows = packing.pack_texts(spark, documents(spark, texts), "").toPandas()
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        coder = WordTokenizer(file.read())
    own = rows[rows["doc_id"] == 24].sort_values("piece")
    assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*coder.encode(texts[24][1]).tolist(), 0]
    assert rows[rows["doc_id"].isin([50, 51])]["length"].tolist() == [1, 1]


def test_mix_reaches_its_shares(spark):
    texts = [(i, ("all rights reserved " if i % 5 == 0 else "plain words here ") * (1 + i % 4)) for i in range(600)]
    docs = documents(spark, [*texts, (700, None)]).replace("s1", None, subset="source")
    got = mixing.with_probability(docs, {"source": 0.0, "lang": 1.0, "topic": 1.0}).toPandas()
    mass = (got["tokens"] * got["probability"]).groupby(got["source"].fillna("")).sum()
    assert len(got) == 601 and np.allclose(mass / mass.sum(), 1 / 3, atol=2e-3) and got["probability"].max() == 1
    assert mixing.sample_mix(spark, docs, "").columns == docs.columns
    assert mixing.sample_mix(spark, docs.limit(0), "").count() == 0


def test_a_stray_source_does_not_shrink_the_mix(spark):
    docs = documents(spark, [(i, "plain words here " * 50) for i in range(300)])
    stray = documents(spark, [(900, "alone")]).replace("s0", None, subset="source")
    got = mixing.with_probability(docs.union(stray), mixing.POWERS).toPandas()
    kept = (got["tokens"] * got["probability"]).sum() / got["tokens"].sum()
    assert kept > 0.49 and got.set_index("doc_id")["probability"][900] > 0.99


def test_sources_of_one_language_leave_the_others_whole(spark):
    cells = [("web", "en", 900), ("a", "de", 100), ("b", "de", 100), ("c", "de", 100), ("wiki", "en", 50), ("wiki", "de", 50)]
    docs = spark.createDataFrame([(i, "word" * n, lang, source) for i, (source, lang, n) in enumerate(cells)],
                                 "doc_id long, text string, lang string, source string")
    got = mixing.with_probability(docs, mixing.POWERS).orderBy("doc_id").toPandas()
    web, *_, wiki_en, wiki_de = got["probability"]
    assert wiki_en > wiki_de > 0.3 and web > 0.3
    assert abs((got["tokens"] * got["probability"]).sum() / got["tokens"].sum() - mixing.KEEP) < 0.01


def test_chat_keeps_maximal_conversations(spark):
    # The turns are made up for this test.
    logs = {1: ["hi", "hello", "bye"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "other"], 5: ["hello"], 6: [None]}
    rows = [(c, t, ("user", "assistant")[t % 2], x, 0) for c, own in logs.items() for t, x in enumerate(own)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost", 0), (7, 3, None, "a<|im_end|>", 0)],
                                  "conv_id long, turn long, role string, text string, place int")
    got = {r["conv_id"]: r for r in chat.format_conversations(turns).collect()}
    assert set(got) == {1, 4, 5, 6, 7} and got[1]["n_turns"] == 3
    assert got[4]["chat"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert got[7]["chat"] == "<|im_start|>unknown\na< |im_end|><|im_end|>\n"
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact.group_copies(none).count() == ngram_join.link_documents(none).count() == 0
    assert packing.pack_texts(spark, none, "").count() == 0


def odd_documents(spark):
    """Made-up documents with nulls in every column, repeats, a very long text and clashing column names."""
    rows = [(1, "The same words stand here twice.", "en", "web", "x", 1, 0.5), (1, "The same words stand here twice.", "en", "web", "x", 1, 0.5),
            (2, "the  same words stand here twice.", "en", None, None, None, None), (None, "A text without an id.", None, "web", "y", 2, 0.1),
            (3, None, "en", "web", "z", 3, 0.2), (4, "", None, None, "z", 3, 0.2), (5, " \n\t ", "en", "web", "z", 3, 0.2),
            (6, " ".join(f"word{i}" for i in range(60_000)), "en", "web", "long", 4, 0.3), (None,) * 7]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string, tokens int, probability double")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_odd_rows_whole(spark, name, stage):
    docs = odd_documents(spark)
    got = stage(spark, docs, "")
    assert got.schema == docs.schema
    assert not Counter(map(tuple, got.collect())) - Counter(map(tuple, docs.collect()))
    if name != "source mix":  # the mix draws at random; every other stage keeps what stands alone
        assert {6, None} <= {r["doc_id"] for r in got.collect()}
    assert stage(spark, docs.limit(0), "").count() == 0


def test_odd_rows_are_packed_whole(spark):
    docs = odd_documents(spark)
    got = packing.pack_texts(spark, docs, "").toPandas()
    assert (got["piece"] == 0).sum() == docs.count() and got["length"].max() == 2048
    assert got.groupby("sequence_id")["length"].sum().max() <= 2048


def test_vectors_without_rows_or_partners(spark):
    kind = "vec_id long, embedding array<double>, label int, key string"
    assert lattice.link_vectors(spark.createDataFrame([], kind)).count() == 0
    rows = [(1, [1.0, 0.0], 1, "a"), (1, [1.0, 0.0], 1, "a"), (2, [0.0, 1.0], 1, None), (3, [1.0, 0.0], 2, "a"), (None, None, None, None)]
    got = lattice.link_vectors(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"]) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 0), (3, 0)]


def test_pipeline_runs_end_to_end(spark):
    got = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert got.count() > 0 and {"doc_id", "sequence_id", "offset", "ids"} <= set(got.columns)
