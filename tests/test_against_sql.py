"""Each query with a reference SQL statement must return the same rows as
DuckDB running that statement over the same Parquet tables."""

from __future__ import annotations

import pytest

from conftest_shared import assert_same_rows, duck_for, table_dir
from textcrate.plans import genre as G


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_dictionary_with_low_threshold(spark, folder):
    base = table_dir(folder)
    got = G.genre_label_dictionary(spark, base, more_than=1)
    assert got.count() > 1
    assert_same_rows(got, duck_for(base), G.GENRE_LABEL_DICTIONARY_SQL.replace("> 200", "> 1"))
