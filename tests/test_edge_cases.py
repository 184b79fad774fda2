"""Hand-worked cases for each operator, on small frames built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textcrate.functions import scores as SC
from textcrate.functions import text as X
from textcrate.operators import entities as E
from textcrate.operators import metrics as M
from textcrate.operators import vocab as V
from textcrate.plans.genre import random_split
from textcrate.sources.tables import FILM_PLOTS, read_corpus_csv


def one_col(spark, values, name="s", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


@pytest.mark.parametrize("cast_list,expected", [
    ("Ada Stone, Ben Marsh", ["Ada Stone", "Ben Marsh"]),
    ("Ada Stone and Ben Marsh & Cleo Park", ["Ada Stone", "Ben Marsh & Cleo Park"]),
    ("Ada Stone\r\nBen Marsh", ["Ada Stone", "Ben Marsh"]),
    ("Ada Stone\nBen Marsh", ["Ada Stone\nBen Marsh"]),
    ("Ada Stone, and Ben Marsh", ["Ada Stone", "and Ben Marsh"]),
    ("Ada Stone, Jr., Bo,", ["Ada Stone"]),
    (" Ada Stone\t, Ada Stone", ["Ada Stone", "Ada Stone"]),
    ("Ann Lee & Bo Ray and Cy Dee", ["Ann Lee & Bo Ray", "Cy Dee"]),
    (" Zoë Ågren , Li Wu, Bo", ["Zoë Ågren", "Li Wu"]),
])
def test_split_names(spark, cast_list, expected):
    got = one_col(spark, [cast_list]).select(X.split_names(F.col("s")).alias("n")).first()["n"]
    assert got == expected


@pytest.mark.parametrize("entity,text,substring,word", [
    ("Ann Lee", "Ann Lee met Ann in Leeds.", "UNK met UNK in UNKds.", "UNK met UNK in Leeds."),
    ("Ann Lee", "Annie", "UNKie", "Annie"),
    ("Ann Lee", "ann and Ben Marsh", "ann and Ben Marsh", "ann and Ben Marsh"),
    ("Max K. Roe", "Max K. Roe met Kit.", "UNUNKmet UNUNK.", "UNK met Kit."),
    ("Ann Lee", "(Ann Lee) and Ann_Lee", "(UNK) and UNK_UNK", "(UNK) and Ann_Lee"),
])
def test_masks(spark, entity, text, substring, word):
    df = spark.createDataFrame([(entity, text)], "entity string, text string")
    row = df.select(X.mask(F.col("text"), F.col("entity"), "substring").alias("s"),
                    X.mask(F.col("text"), F.col("entity"), "word").alias("w")).first()
    assert (row["s"], row["w"]) == (substring, word)


def test_mask_treats_regex_characters_literally(spark):
    # A made-up credit holding regex metacharacters.
    df = spark.createDataFrame([("Jo (Jr) Ray+", "Jo (Jr) Ray+ met Jo.")], "entity string, text string")
    assert df.select(X.mask(F.col("text"), F.col("entity"), "word")).first()[0] == "UNK met UNK."


@pytest.mark.parametrize("text,tokens", [
    ("Hello, World!", ["hello", "world"]),
    ("Café №5 isn't", ["caf", "isn", "t"]),
    ("UNK met 2 men", ["unk", "met", "men"]),
    ("1999...", []),
    ("", []),
    ("﻿BOM\r\nline\tTab", ["bom", "line", "tab"]),
])
def test_tokens(spark, text, tokens):
    assert one_col(spark, [text]).select(X.tokens(F.col("s"))).first()[0] == tokens


def test_tokens_equal_normalised_word_runs(spark):
    # Letters that lower-case to ASCII (dotted capital I, Kelvin sign), a
    # ligature, digits inside words and mixed breaks.
    texts = ["\u0130stanbul KELVIN \u212a x", "A1b2C3 \ufb01ne", "Don\u2019t\u2014stop", "\x0bVT\x0cFF\x00nul", None]
    df = one_col(spark, texts)
    three_pass = F.regexp_extract_all(X.normalize(F.col("s")), F.lit(X.WORD), 0)
    rows = df.select(X.tokens(F.col("s")).alias("a"), three_pass.alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)
    assert rows[0]["a"] == ["stanbul", "kelvin", "x"]


def test_normalize_keeps_length_and_spaces(spark):
    row = one_col(spark, ["Hello, World!", "Café №5"]).select(X.normalize(F.col("s")).alias("n")).collect()
    assert [r["n"] for r in row] == ["hello  world ", "caf    "]


def test_chunks(spark):
    lengths = [999, 1000, 1001, 2000, 2999, 0]
    df = spark.createDataFrame([(i, "x" * n) for i, n in enumerate(lengths)], "id int, plot string")
    counts = dict(E.chunk_rows(df, "plot", 1000).groupBy("id").count().collect())
    assert [counts.get(i, 0) for i in range(len(lengths))] == [0, 0, 1, 2, 2, 0]
    text = "".join(chr(ord("a") + i % 26) for i in range(2500))
    rows = E.chunk_rows(spark.createDataFrame([(1, text)], "id int, plot string"), "plot", 1000).orderBy(
        "chunk_no").collect()
    assert "".join(r["text"] for r in rows) == text[:2000]
    assert all(len(r["text"]) == 1000 for r in rows)


@pytest.mark.parametrize("n,sizes", [(1600, (1024, 256, 320)), (1646, (1052, 264, 330)), (5, (3, 1, 1)),
                                     (15, (9, 3, 3)), (1, (0, 0, 1))])
def test_split_sizes(spark, n, sizes):
    df = random_split(spark.range(n).withColumnRenamed("id", "k"), "k", 42)
    got = dict(df.groupBy("split").count().collect())
    assert (got.get("train", 0), got.get("valid", 0), got.get("test", 0)) == sizes


def test_vocabulary_and_encoding(spark):
    docs = spark.createDataFrame([(1, "dog cat cat bird"), (2, "cat dog cat dog"), (3, "emu emu emu bird")],
                                 "id long, text string")
    counts = V.token_counts(V.token_rows(docs, "text", "id"), "id")
    vocab = V.build_vocabulary(counts, "id", 3)
    assert {r["token"]: r["token_id"] for r in vocab.collect()} == {"": 0, "UNK": 1, "dog": 2, "cat": 3, "emu": 4}
    enc = V.encode_sequences(docs, "text", "id", vocab, 4)
    assert {r["id"]: (r["token_ids"], r["length"]) for r in enc.collect()} == {
        1: ([2, 3, 3, 1], 4), 2: ([3, 2, 3, 2], 4), 3: ([4, 4, 4, 1], 4)}


def test_encoding_keeps_empty_texts(spark):
    docs = spark.createDataFrame([(1, "dog dog dog"), (2, "123 !!"), (3, None)], "id long, text string")
    vocab = V.build_vocabulary(V.token_counts(V.token_rows(docs, "text", "id"), "id"), "id", 3)
    enc = {r["id"]: (r["token_ids"], r["length"]) for r in V.encode_sequences(docs, "text", "id", vocab, 3).collect()}
    assert enc == {1: ([2, 2, 2], 3), 2: ([0, 0, 0], 0), 3: ([0, 0, 0], 0)}


def test_pad_truncate(spark):
    df = spark.createDataFrame([([2, 3],), ([2, 3, 4, 5, 6],)], "ids array<int>")
    assert [r[0] for r in df.select(V.pad_truncate(F.col("ids"), 4)).collect()] == [[2, 3, 0, 0], [2, 3, 4, 5]]


def test_pad_to_batch_max(spark):
    df = spark.createDataFrame([(0, [5]), (0, [6, 7, 8]), (1, [9])], "b long, token_ids array<int>")
    got = sorted(tuple(r["token_ids"]) for r in V.pad_to_batch_max(df, "b").collect())
    assert got == [(5, 0, 0), (6, 7, 8), (9,)]


def test_argmax_and_losses(spark):
    df = spark.createDataFrame([([1.0, 1.0, 0.0], 0), ([2.0, 0.0, 0.0], 0), ([0.0, 1000.0, 0.0], 1),
                                ([0.0, 0.0, 0.0], 2), ([], 0), (None, 0)], "s array<double>, y int")
    rows = df.select(SC.argmax(F.col("s")).alias("p"), SC.cross_entropy(F.col("s"), F.col("y")).alias("l")).collect()
    assert [r["p"] for r in rows] == [0, 0, 1, 0, None, None]
    assert math.isclose(rows[1]["l"], 0.239545, abs_tol=1e-6)
    assert math.isclose(rows[2]["l"], 0.0, abs_tol=1e-9)
    assert math.isclose(rows[3]["l"], 1.098612, abs_tol=1e-6)


def test_accuracy_mcc_confusion(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0)]
    df = spark.createDataFrame([(1, t, p) for t, p in pairs], "g int, label_id int, prediction int")
    rep = M.classification_report(df, ["g"], scores_col=None).first()
    assert math.isclose(rep["accuracy"], 0.6) and math.isclose(rep["mcc"], 0.360844, abs_tol=1e-6)
    cells = M.confusion_cells(df, ["g"], spark.createDataFrame([(1, 3)], "g int, k int"))
    matrix = {(r["label_id"], r["prediction"]): (r["n"], r["share"]) for r in cells.collect()}
    assert [[matrix[(i, j)][0] for j in range(3)] for i in range(3)] == [[1, 1, 0], [0, 2, 0], [1, 0, 0]]
    assert math.isclose(sum(v[1] for v in matrix.values()), 1.0)


def test_mcc_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0, 0), (1, 0, 0)], "g int, label_id int, prediction int")
    assert M.classification_report(df, ["g"], scores_col=None).first()["mcc"] == 0.0


def test_corpus_csv_round_trip(spark, tmp_path):
    # Made-up film records: a quoted comma, doubled quotes, CRLF and LF
    # breaks inside the plot, an empty director and an exact repeat.
    header = '"Release Year","Title","Origin/Ethnicity","Director","Cast","Genre","Wiki Page","Plot"\n'
    rows = [
        '1950,"A, B","American","Ann Lee","Bo Ray, Cy Day","drama","https://example.org/a","He said ""no"".\r\nThen left.\nEnd."\n',
        '1951,"C","British",,"Unknown","unknown","https://example.org/c","Short."\n',
        '1950,"A, B","American","Ann Lee","Bo Ray, Cy Day","drama","https://example.org/a","He said ""no"".\r\nThen left.\nEnd."\n',
    ]
    (tmp_path / "corpus.csv").write_bytes((header + "".join(rows)).encode("utf-8"))
    df = read_corpus_csv(spark, str(tmp_path / "corpus.csv"))
    assert df.columns == [f.name for f in FILM_PLOTS.fields]
    got = df.orderBy("release_year", "plot_id").collect()
    assert len(got) == 3
    first = got[0]
    assert (first["release_year"], first["title"], first["origin"], first["cast_list"]) == (
        1950, "A, B", "American", "Bo Ray, Cy Day")
    assert first["plot"] == 'He said "no".\r\nThen left.\nEnd.'
    assert got[0]["plot_id"] == got[1]["plot_id"]
    assert got[2]["director"] is None and got[2]["ingested_at"] is None
    assert df.dropDuplicates(["plot_id"]).count() == 2


def test_saved_table_is_written_once_and_skips_unfinished_folders(spark, tmp_path):
    from textcrate.session import finished_folders, saved_table

    path = str(tmp_path / "t")
    assert saved_table(spark.range(5).toDF("x"), path).count() == 5
    assert saved_table(spark.range(9).toDF("x"), path).count() == 5
    (tmp_path / "u" / "_temporary").mkdir(parents=True)  # as a run stopped while writing leaves it
    assert saved_table(spark.range(3).toDF("x"), str(tmp_path / "u")).count() == 3
    assert [f.rsplit("/", 1)[1] for f in finished_folders(spark, str(tmp_path / "*"))] == ["t", "u_2"]


def test_dot_in_a_masked_name_matches_line_breaks(spark):
    from pyspark.sql import functions as F

    from textcrate.functions.text import mask

    row = spark.createDataFrame([("met K\n", "Max K.")], "t string, n string")
    assert row.select(mask(F.col("t"), F.col("n"), "substring")).first()[0] == "met UNK"


def test_byte_prefix_bucket_follows_byte_order(spark):
    from textcrate.operators.ranking import byte_prefix_bucket

    words = ["", "A", "Zed", "a", "ab", "b", "été", "日本", "~", "\x00x"]
    df = one_col(spark, words)
    rows = df.select("s", byte_prefix_bucket("s").alias("b")).collect()
    ordered = sorted(rows, key=lambda r: r["s"].encode("utf-8"))
    buckets = [r["b"] for r in ordered]
    assert buckets == sorted(buckets)
    assert {r["s"]: r["b"] for r in rows}[""] == 0


def test_with_scalars_attaches_one_row(spark):
    from textcrate.operators.scalars import with_scalars

    df = spark.createDataFrame([(1, 2), (2, 3)], "k int, v int")
    out = with_scalars(df, df.agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("rows")))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, 5, 2), (2, 3, 5, 2)]
