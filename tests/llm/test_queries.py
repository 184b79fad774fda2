"""The scoring jobs as a user calls them, over whole tables."""

from __future__ import annotations

import re
from zlib import crc32

import pytest
from conftest_shared import table_dir

from textcrate.llm import chat, langid, licenses, mixing, quality, toxicity
from textcrate.llm.common import load

#: Insults that the toxic documents of the tables use.
INSULTS = {"clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"}


def texts_of(spark, base_dir):
    return {r["doc_id"]: r["text"] for r in load(spark, base_dir, "documents").select("doc_id", "text").collect()}


def is_held_out(doc_id, folds, fold):
    return crc32(str(doc_id).encode()) % folds == fold


def test_toxic_documents_are_caught(spark):
    base_dir = table_dir("sf0.1")
    texts = texts_of(spark, base_dir)
    marked = {r["doc_id"]: r["toxic"] for r in load(spark, base_dir, "labels").collect()}
    got = toxicity.predict_toxicity(spark, base_dir)
    rows = got.collect()
    assert len(rows) == len(texts) and all(r["held_out"] == is_held_out(r["doc_id"], 5, 0) for r in rows)
    test = [r for r in rows if r["held_out"] and marked.get(r["doc_id"]) is not None]
    missed = [r["doc_id"] for r in test if marked[r["doc_id"]] == 1 and not r["toxic"]]
    assert not [i for i in missed if INSULTS & set(re.findall("[a-z]+", texts[i].lower()))]
    assert len(missed) <= 0.1 * sum(marked[r["doc_id"]] == 1 for r in test)
    assert sum(r["toxic"] for r in test if marked[r["doc_id"]] == 0) <= 1


def test_insults_weigh_most(spark):
    base_dir = table_dir("sf0.1")
    model = toxicity.learn_toxicity(load(spark, base_dir, "documents"), load(spark, base_dir, "labels"))

    def weight(word):
        return sum(model.weights[model.columns[t]] for t in toxicity.terms([word]) if t in model.columns)

    rare = [w for w in model.columns if not w.endswith(b"*") and w.decode("utf-8", "replace") not in INSULTS]
    insults = sorted(weight(w.encode()) for w in INSULTS)
    assert insults[0] > 0 and insults[len(insults) // 2] > sorted(map(weight, rare))[int(0.9 * len(rare))]


def test_quality_of_unseen_documents(spark):
    base_dir = table_dir("sf0.01")
    marked = {r["doc_id"]: r["quality"] for r in load(spark, base_dir, "labels").collect()}
    got = quality.predict_quality(spark, base_dir)
    assert got.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    rows = got.collect()
    assert len(rows) == load(spark, base_dir, "documents").count()
    assert all(r["held_out"] == is_held_out(r["doc_id"], 5, 0) and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    test = [r["predicted"] == marked[r["doc_id"]] for r in rows if r["held_out"] and marked.get(r["doc_id"]) is not None]
    assert sum(test) >= 0.95 * len(test) > 0


def test_languages_of_unseen_documents(spark):
    base_dir = table_dir("sf0.01")
    known = {r["doc_id"]: r["lang"] for r in load(spark, base_dir, "documents").select("doc_id", "lang").collect()}
    got = langid.predict_languages(spark, base_dir)
    assert got.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = got.collect()
    assert len(rows) == len(known) and all(r["held_out"] == is_held_out(r["doc_id"], 4, 2) for r in rows)
    test = [r["lang_pred"] == known[r["doc_id"]] for r in rows if r["held_out"] and known[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(test) >= 0.99 * len(test) > 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_licence_phrases_match_a_plain_search(spark, name):
    base_dir = table_dir(name)
    got = licenses.find_licenses(spark, base_dir)
    assert got.columns[:8] == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def searched(doc_id, text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found))
                  if found[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        return doc_id, len(found), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))

    rows = got.collect()
    docs = load(spark, base_dir, "documents").select("doc_id", "text").collect()
    assert sorted((tuple(r)[:6] for r in rows), key=repr) == sorted((searched(*r) for r in docs), key=repr)
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in rows)


def test_every_document_has_a_probability_in_the_mix(spark):
    base_dir = table_dir("sf0.01")
    rows = mixing.mix_sources(spark, base_dir).collect()
    assert len(rows) == load(spark, base_dir, "documents").count() and all(0 < r["probability"] <= 1 for r in rows)
    kept = sum(r["tokens"] for r in rows if r["sampled"]) / sum(r["tokens"] for r in rows)
    assert abs(kept - sum(r["tokens"] * r["probability"] for r in rows) / sum(r["tokens"] for r in rows)) < 0.1


def test_rendered_chats_are_those_that_no_other_continues(spark):
    base_dir = table_dir("sf0.01")
    turns = {}
    for r in load(spark, base_dir, "conversations").orderBy("conv_id", "turn").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    prefixes = {tuple(t[:n]) for t in turns.values() for n in range(1, len(t))}
    whole = {tuple(t) for t in turns.values()} - prefixes
    got = chat.render_conversations(spark, base_dir).collect()
    assert {tuple(turns[r["conv_id"]]) for r in got} == whole and len(got) == len(whole)
