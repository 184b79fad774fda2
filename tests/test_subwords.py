"""Subword ids are made from few texts at a time."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd

from textcrate.operators import external as X


class LetterTokenizer:
    """One id per character; notes how many texts it was given at once."""

    def __init__(self):
        self.given = []

    def encode_batch(self, texts, add_special_tokens):
        self.given.append(len(texts))
        return [SimpleNamespace(ids=[ord(c) for c in t]) for t in texts]


def test_a_large_batch_is_encoded_in_parts():
    tokenizer, texts = LetterTokenizer(), ["ab" * (i % 5) for i in range(3000)]
    batch = pd.DataFrame({"id": range(7, 3007), "_text": texts}, index=range(50, 3050))
    got = pd.concat(X.encoded_parts(tokenizer, batch, "id", 6))
    assert got["id"].tolist() == list(range(7, 3007))
    assert [list(ids) for ids in got["ids"]] == [[ord(c) for c in t[:6]] for t in texts]
    assert max(tokenizer.given) <= X.TOGETHER and sum(tokenizer.given) == 3000
