"""Jobs recomputed from their inputs with plain Python."""

from __future__ import annotations

import functools
from collections import Counter

import pytest

from conftest_shared import table_dir
from textcrate.plans import cast, models, tokens


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_are_padded_to_their_longest_plot(spark, folder):
    base = table_dir(folder)
    encoded = sorted((r["plot_id"], list(r["token_ids"][:r["length"]])) for r in tokens.encode_plots(spark, base).collect())
    want = {}
    for start in range(0, len(encoded), 16):
        longest = max(len(ids) for _, ids in encoded[start:start + 16])
        for plot, ids in encoded[start:start + 16]:
            want[plot] = (start // 16, len(ids), ids + [0] * (longest - len(ids)))
    assert {r["plot_id"]: (r["batch_id"], r["length"], list(r["token_ids"])) for r in tokens.pad_batches(spark, base).collect()} == want


def test_frequent_names_are_estimated_closely(spark):
    base = table_dir("sf0.01")
    exact = Counter(r["entity"] for r in cast.mentions(spark, base).collect())
    got = {r[0]: r[1] for r in cast.approx_cast_counts(spark, base, k=20).collect()}
    assert {name for name, _ in exact.most_common(5)} <= set(got)
    assert all(abs(n - exact[name]) <= 0.001 * exact.total() + 1 for name, n in got.items())


def test_genre_sequences_with_a_lower_threshold(spark):
    base = table_dir("sf0.01")
    got = models.genre_sequence_dataset(spark, base, more_than=5, cap=20).toPandas()
    assert len(got) > 20 and got["plot_id"].is_unique and got["label_id"].value_counts().max() <= 20
    assert all(len(ids) == 200 and not any(ids[n:]) and all(ids[:n]) for ids, n in zip(got["token_ids"], got["length"]))
    test = -(-len(got) // 5)
    assert got["split"].value_counts().to_dict() == {"test": test, "valid": -(-(len(got) - test) // 5), "train": len(got) - test - -(-(len(got) - test) // 5)}
