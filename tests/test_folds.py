"""Folds of whole groups, and cross-validation over them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from conftest_shared import table_dir
from textcrate.operators.folds import deal_folds
from textcrate.plans.crossval import cast_cross_validation


def check_folds(rows: list[tuple[int, int, int]], folds: int) -> None:
    """(group, label, fold) rows: no group in two folds; labels spread evenly."""
    where, held, sizes = defaultdict(set), Counter(), Counter()
    for group, label, fold in rows:
        where[group].add(fold)
        held[label, fold] += 1
        sizes[group] += 1
    assert all(len(f) == 1 for f in where.values())
    largest = max(sizes.values())
    for label in {label for _, label, _ in rows}:
        own = [held[label, f] for f in range(folds)]
        assert all(abs(n - sum(own) / folds) <= largest for n in own)


@pytest.mark.parametrize("groups", [1, 7, 60, 900])
def test_labels_are_spread_evenly(spark, groups):
    rng = random.Random(groups)
    rows = []
    for group in range(groups):  # one label is in most groups, and some groups have several labels
        labels = rng.sample(range(10), rng.choice([1, 1, 1, 2, 4])) if rng.random() < 0.6 else [0]
        rows += [(group, label) for label in labels for _ in range(rng.choice([1, 2, 3, 9]))]
    table = spark.createDataFrame(rows, "film long, label int")
    fold = dict(deal_folds(table, "film", "label", 5).collect())
    assert set(fold) == set(range(groups)) and fold == dict(deal_folds(table.repartition(3), "film", "label", 5).collect())
    check_folds([(g, label, fold[g]) for g, label in rows], 5)


def test_every_chunk_is_tested_once(spark, tmp_path):
    found = cast_cross_validation(spark, table_dir("sf0.01"), out_dir=str(tmp_path)).collect()
    assert len({r["example_id"] for r in found}) == len(found) == spark.read.parquet(f"{tmp_path}/chunks").count() > 0
    check_folds([(r["plot_id"], r["label_id"], r["fold"]) for r in found], 5)
    assert spark.read.parquet(f"{tmp_path}/accuracy").count() == 6
    again = cast_cross_validation(spark, table_dir("sf0.01"), out_dir=str(tmp_path)).collect()
    assert sorted(again) == sorted(found)
