"""Scoring operators on small made-up texts, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from textcrate.llm import langid, licenses, quality, toxicity

DOCS = "doc_id long, text string, lang string, score string"
ENGLISH = "the cat and the dog went to the house with that old man and then they were there"
GERMAN = "der hund und die katze sind nicht in dem haus und das ist ein schönes wetter für uns"


def test_language_profiles(spark):
    rows = [(i, f"{text} {i}", lang, "x") for i, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 4)]
    profiles = langid.learn_profiles(spark.createDataFrame([*rows, (99, None, "fr", ""), (98, "x", None, "")], DOCS))
    assert {r["lang"] for r in profiles.select("lang").distinct().collect()} == {"en", "de"}
    odd = [(1, "the man was with the dog", None, ""), (2, "das wetter ist nicht für die katze", None, ""),
           (3, None, None, ""), (4, "", None, ""), (5, "12 34 ½ Ⅷ ² !!", None, ""), (1, "the house " * 5000, None, "")]
    got = langid.identify(spark.createDataFrame(odd, DOCS), profiles)
    assert got.columns == ["doc_id", "text", "lang", "score", "lang_pred"]
    assert sorted((r["doc_id"], r["lang_pred"]) for r in got.collect()) == [
        (1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und")]
    assert all(0 <= r["score"] <= 1 for r in got.collect())


def test_nothing_learned_means_no_language(spark):
    empty = spark.createDataFrame([], DOCS)
    docs = spark.createDataFrame([(1, ENGLISH, None, "")], DOCS)
    assert langid.identify(docs, langid.learn_profiles(empty)).first()["lang_pred"] == "und"
    assert langid.keep_identified(spark, empty, "").count() == 0


def test_unlabelled_texts_stay(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None, ""), (2, GERMAN, None, ""), (3, None, None, ""), (4, "12 !", None, "")], DOCS)
    assert sorted(r["doc_id"] for r in langid.keep_identified(spark, docs, "").collect()) == [1, 2]


# Sentences are drawn from a few common words of each language.
def test_languages_of_one_script_are_told_apart(spark):
    common = {"hi": "यह है और में की के से को पर नहीं था लिए एक हम वह", "mr": "हा आहे आणि मध्ये ची च्या ला वर नाही होता साठी एक आम्ही तो",
              "ru": "это был она они что как его для при уже если только", "uk": "це був вона вони що як його для при вже якщо тільки"}
    random = np.random.default_rng(5)
    rows = [(i, " ".join(random.choice(text.split(), 12)), lang, "") for i, (lang, text) in enumerate(list(common.items()) * 30)]
    profiles = langid.learn_profiles(spark.createDataFrame(rows[:60], DOCS))
    got = langid.identify(spark.createDataFrame(rows[60:], DOCS), profiles).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 58


def test_ngrams_are_of_whole_characters():
    assert len(set(langid.gram_codes("น้ำ"))) == 3 + 4 + 3
    assert set(langid.gram_codes("学生")).isdisjoint(langid.gram_codes("先輩").tolist())
    assert sorted(langid.gram_codes("A--b")) == sorted(langid.gram_codes("a b"))


def test_additive_model_learns_single_and_joint_effects():
    random = np.random.default_rng(0)
    x = random.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(x[:3000], y[:3000])
    assert (((model.score(x[3000:]) > 0.5) == y[3000:]).mean()) > 0.9
    flat = quality.fit_additive(x, np.ones(len(x)))
    assert (flat.score(x) > 0.99).all()


def test_quality_tells_shouting_from_prose(spark):
    texts = {i: (f"A calm line about weather number {i} and nothing else.", 1) if i % 3 else (f"BUY!! NOW!! {i} BUY!!", 0)
             for i in range(120)}
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()] + [(500, None), (501, "")], "doc_id long, text string")
    scored = docs.select("doc_id", quality.text_features("text").alias("values"))
    labels = spark.createDataFrame([(i, q) for i, (_, q) in texts.items() if i < 90] + [(2, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(scored, quality.fit_quality(scored, labels)).collect()}
    assert len(got) == 122 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] > 0.5) == bool(texts[i][1]) for i in range(90, 120))


def test_licence_places_and_notices(spark):
    notice = dict(licenses.NOTICES)["mit"]
    texts = {1: "Released under the MIT License. See the mit-license file; MIT LICENSES differ.", 2: f"Header. {notice} end",
             3: None, 4: "", 5: "mit. other license, permission is granted to nobody", 6: "GNU General Public License " * 3,
             7: notice.replace("merge, publish", "blend, merge, publish")}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(rows).collect()}
    assert [tuple(p) for p in got[1]["places"]] == [("mit", 3), ("mit", 7)]
    assert [(s["label"], s["first"]) for s in got[2]["spans"]] == [("mit", 1)] and got[2]["spans"][0]["share"] == 1.0
    assert all(not got[i]["places"] and not got[i]["spans"] for i in (3, 4, 5))
    assert [p["word"] for p in got[6]["places"]] == [1, 5, 9]
    assert [s["label"] for s in got[7]["spans"]] == ["mit"]
    assert got[3]["n_words"] == 0


@pytest.mark.parametrize("label, name", [
    ("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"), ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivs")])
def test_creative_commons_conditions_are_told_apart(label, name):
    automaton = licenses.LicenceAutomaton(licenses.PHRASES, licenses.NOTICES)
    long = f"This work is licensed under a Creative Commons {name} %s License."
    short = f"Licensed under CC {label[3:].upper()} %s."
    for text in (long % "4.0 International", long % "3.0 Unported", short % "4.0", short % "3.0"):
        assert {s[0] for s in automaton.scan(licenses.words(text))[1]} == {label}
    both = automaton.scan(licenses.words(f"Licensed under CC BY 4.0. {short % '4.0'}"))[1]
    assert {s[0] for s in both} == {"cc-by", label}


@pytest.mark.parametrize("label, notice", licenses.NOTICES)
def test_every_notice_names_its_own_licence_only(label, notice):
    automaton = licenses.LicenceAutomaton(licenses.PHRASES, licenses.NOTICES)
    for text in (notice, f"Copyright 2020. {notice}; either version 3, or any later version."):
        assert {s[0] for s in automaton.scan(licenses.words(text))[1]} == {label}


def test_automaton_finds_what_a_plain_search_finds():
    random = np.random.default_rng(3)
    phrases = {"a b": "x", "b a b": "y", "c": "z"}
    automaton = licenses.LicenceAutomaton(phrases, [("n", "a b a c b a b")])
    for _ in range(300):
        tokens = [bytes([c]) for c in random.choice([*b"abcd"], 30)]
        want = sorted((label, i) for text, label in phrases.items() for i in range(30)
                      if tokens[i:i + len(text.split())] == [w.encode() for w in text.split()])
        assert sorted(automaton.scan(tokens)[0]) == want


# The insults are made up for this test.
@pytest.mark.parametrize("labelled", [True, False])
def test_toxicity_grades(spark, labelled):
    clean = [(i, f"a quiet walk along the river number{i % 7}") for i in range(60)]
    toxic = [(100 + i, "you are a blorgface " * (1 + i % 3) + f"number{i % 7}") for i in range(30)]
    docs = spark.createDataFrame([*clean, *toxic, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i, _ in clean + toxic if labelled], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.grade_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert len(got) == 92 and all(0 <= r["severity"] <= toxicity.GRADES for r in got.values())
    if labelled:
        assert all(got[i]["toxic"] == (100 <= i < 900) for i in got)
        assert got[102]["severity"] > got[100]["severity"]
