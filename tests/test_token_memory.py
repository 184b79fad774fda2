"""Counting tokens never sorts their occurrences."""

from __future__ import annotations

from datetime import datetime

import pytest

from textcrate.operators import vocab as V
from textcrate.plans import tokens
from textcrate.sources.tables import FILM_PLOTS, WORD_VECTORS


def sorts_occurrences(df) -> bool:
    return "SortAggregate(key=[token" in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def base(spark, tmp_path):
    day = datetime(2020, 5, 1)
    plots = [(i, 2000, "title", "American", None, None, "drama", "page", text, day, day)
             for i, text in enumerate(["cat dog cat", "dog, Dog! emu", "", "emu cat"])]
    spark.createDataFrame(plots, FILM_PLOTS).write.parquet(f"{tmp_path}/film_plots.parquet")
    spark.createDataFrame([], WORD_VECTORS).write.parquet(f"{tmp_path}/word_vectors.parquet")
    return str(tmp_path)


def test_counts_of_texts_equal_those_of_their_tokens(spark, base):
    counts = tokens.token_counts(spark, base)
    assert not sorts_occurrences(counts)
    assert sorted(map(tuple, counts.collect())) == [("cat", 3, 2, 0, 0), ("dog", 3, 2, 0, 1), ("emu", 2, 2, 1, 2)]
    rows = V.token_rows(spark.read.parquet(f"{base}/film_plots.parquet"), "plot", "plot_id")
    assert sorted(counts.collect()) == sorted(V.token_counts(rows, "plot_id").collect())


@pytest.mark.parametrize("job", [tokens.plot_vocabulary, tokens.encode_plots, tokens.pad_batches])
def test_vocabularies_are_counted_without_a_sort(spark, base, monkeypatch, job):
    written = []
    monkeypatch.setattr(V, "materialize", lambda df: written.append(df) or df)
    job(spark, base)
    assert written and not any(map(sorts_occurrences, written))
