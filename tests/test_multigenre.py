"""Genres of compound labels."""

from __future__ import annotations

from conftest_shared import table_dir
from textcrate.plans import multigenre as M


def test_base_genres_contain_no_other(spark):
    typed = ["Drama"] * 4 + ["comedy, drama"] * 4 + [" comedy"] * 4 + ["melodrama "] * 4 + ["unknown"] * 9 + [""] * 9 + ["rare"] + ["Sci-Fi"] * 2 \
        + ["science fiction"] * 2 + ["sci-fi/comedy", "a.b", "axb"]
    texts = spark.createDataFrame([(t,) for t in typed], "genre string").select(M.genre_text(M.F.col("genre")).alias("genre"))
    assert M.base_genres(texts, 3) == ["comedy", "drama", "melodrama", "science fiction"]
    assert {r[0] for r in texts.collect()} >= {"science fiction/comedy"}


def test_all_genres_are_predicted(spark, tmp_path):
    found = M.multi_genre_classifier(spark, table_dir("sf0.001"), out_dir=str(tmp_path)).toPandas()
    data = spark.read.parquet(f"{tmp_path}/dataset").toPandas()
    assert len(found) == -(-len(data) // 5) and found["plot_id"].is_unique
    assert all(list(x) == sorted(set(x)) for c in ("genres", "predicted") for x in found[c])

    def f1(guess) -> float:
        hits = sum(len(set(g) & set(t)) for g, t in zip(guess, found["genres"]))
        return 2 * hits / (sum(map(len, guess)) + sum(map(len, found["genres"])))

    commonest = found["genres"].explode().mode()[0]
    assert f1(found["predicted"]) > f1([[commonest]] * len(found))
    print("F1", f1(found["predicted"]), f1([[commonest]] * len(found)), found["genres"].map(len).value_counts().to_dict())
    assert M.multi_genre_classifier(spark, table_dir("sf0.001"), more_than=10 ** 6).count() == 0
