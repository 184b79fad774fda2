"""Licence notices found by a suffix automaton of licence wording.

One generalised suffix automaton holds the words of all notices and short
phrases. Streaming a text through it gives, at every word, the longest match
that ends there. Long matches with the same notice are chained into spans, and
a span that covers enough of a notice reports its licence, unless another
notice matches the same words and more.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.llm.common import load, words

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Creative Commons conditions, and how notices spell them.
CONDITIONS = {"nc": ("NonCommercial", "Non Commercial"), "sa": ("ShareAlike", "Share Alike"),
              "nd": ("NoDerivatives", "No Derivatives", "NoDerivs", "No Derivs")}


def creative_commons() -> list[tuple[str, str]]:
    """Long and short notices of every Creative Commons attribution licence."""
    notices = []
    for conditions in ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        code = "-".join(("by", *conditions))
        notices.append((f"cc-{code}", f"Licensed under CC {code.upper()} 4.0"))
        for spelt in product(*[CONDITIONS[c] for c in conditions]):
            notices.append((f"cc-{code}", f"This work is licensed under a Creative Commons {'-'.join(('Attribution', *spelt))} "
                                          "4.0 International License"))
    return notices


def gnu() -> list[tuple[str, str]]:
    """Notices of the GNU licences, as programs and libraries state them."""
    kinds = [("gpl", ""), ("agpl", "Affero "), ("lgpl", "Lesser "), ("lgpl", "Library ")]
    return [(code, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}"
                   "General Public License as published by the Free Software Foundation")
            for code, kind in kinds for work in ("program", "library")]


#: Public licence notices and the licences that they state.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
            "of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
               "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software. Permission is granted to anyone to "
             "use this software for any purpose, including commercial applications, and to alter it and redistribute it "
             "freely"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
              "software and accompanying documentation covered by this license to use, reproduce, display, distribute, "
              "execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                  "modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
                  "compiled binary, for any purpose, commercial or non-commercial, and by any means"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    *gnu(),
    *creative_commons(),
]


class LicenceAutomaton:
    """Generalised suffix automaton over the words of notices and phrases."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        self.texts = [(label, words(text)) for text, label in phrases.items()]
        self.n_phrases = len(self.texts)
        self.texts += [(label, words(text)) for label, text in notices]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.owners = [-1], [0], [set()]
        for k, (_, tokens) in enumerate(self.texts):
            last = 0
            for word in tokens:
                last = self._extend(last, word)
                state = last
                while state > 0 and k not in self.owners[state]:
                    self.owners[state].add(k)
                    state = self.link[state]
        self.vocabulary = set().union(*self.next)
        self.phrase_ends = self._phrase_ends()

    def _add(self, length: int, link: int, moves: dict[bytes, int], owners: set[int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.owners.append(owners)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """State of the text read so far with ``word`` appended."""
        to = self.next[last].get(word)
        if to is not None:
            return to if self.length[to] == self.length[last] + 1 else self._split(last, word, to)
        new = self._add(self.length[last] + 1, 0, {}, set())
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            to = self.next[last][word]
            self.link[new] = to if self.length[to] == self.length[last] + 1 else self._split(last, word, to)
        return new

    def _split(self, last: int, word: bytes, to: int) -> int:
        """Give the shorter strings of state ``to`` a state of their own."""
        own = self._add(self.length[last] + 1, self.link[to], dict(self.next[to]), set(self.owners[to]))
        self.link[to] = own
        while last >= 0 and self.next[last].get(word) == to:
            self.next[last][word] = own
            last = self.link[last]
        return own

    def _phrase_ends(self) -> dict[int, list[int]]:
        """Per state, the phrases that end wherever a match in it ends."""
        whole = defaultdict(list)
        for k, (_, tokens) in enumerate(self.texts[:self.n_phrases]):
            state = 0
            for word in tokens:
                state = self.next[state][word]
            whole[state].append(k)
        ends = {}
        for state in range(1, len(self.next)):
            at, found = state, []
            while at > 0:
                found += whole.get(at, [])
                at = self.link[at]
            if found:
                ends[state] = found
        return ends

    def scan(self, tokens: list[bytes], least: int = 3, gap: int = 4,
             cover: float = 0.6) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Places of phrases as (label, first word), and spans of notices as
        (label, first word, last word, share of the notice that matched).

        Matches of ``least`` words or more with one notice are chained across
        at most ``gap`` other words; a chain counts from a share of ``cover``.
        A chain gives way to one of another licence whose longest match holds
        its own longest match and is longer, or is the same and covers more of
        its notice."""
        places, matches = [], []
        state = length = 0
        before = -2
        for i in [i for i, word in enumerate(tokens) if word in self.vocabulary] + [len(tokens) + 1]:
            word = tokens[i] if i < len(tokens) else b""
            to = self.next[state].get(word) if i == before + 1 else None
            if to is None:
                if length >= least:  # the match that ended before this word cannot grow
                    matches.append((before - length + 1, before, state))
                if i != before + 1:
                    state = length = 0
                while state > 0 and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                to = self.next[state].get(word, 0)
            state, length, before = to, length + 1 if to else 0, i
            for k in self.phrase_ends.get(state, ()):
                if length >= len(self.texts[k][1]):
                    places.append((self.texts[k][0], i - len(self.texts[k][1]) + 1))
        return places, self._chain(matches, gap, cover)

    def _chain(self, matches: list[tuple[int, int, int]], gap: int, cover: float) -> list[tuple[str, int, int, float]]:
        chains: dict[int, list[list[int]]] = defaultdict(list)
        for first, last, state in matches:
            for k in self.owners[state]:
                if k < self.n_phrases:
                    continue
                own = chains[k]
                if own and first - own[-1][1] <= gap + 1 and own[-1][2] < len(self.texts[k][1]):
                    own[-1][2] += last - max(first - 1, own[-1][1])
                    own[-1][1] = last
                    own[-1][3] = max(own[-1][3], (first, last), key=lambda m: m[1] - m[0])
                else:
                    own.append([first, last, last - first + 1, (first, last)])
        spans = [((self.texts[k][0], first, last, min(1.0, n / len(self.texts[k][1]))), longest)
                 for k, own in chains.items() for first, last, n, longest in own]
        return self._strongest([s for s in spans if s[0][3] >= cover])

    @staticmethod
    def _strongest(spans: list[tuple[tuple[str, int, int, float], tuple[int, int]]]) -> list[tuple[str, int, int, float]]:
        """The spans, each given with its longest match, that no other licence explains better."""
        kept, best = [], []
        # By start, longest first: a match is held by an earlier one if that ends no sooner.
        for span, (first, last) in sorted(spans, key=lambda s: (s[1][0], -s[1][1], -s[0][3])):
            rivals = [b for b in best if b[1] >= last]
            if not any(label != span[0] and ((start, end) != (first, last) or share > span[3]) for start, end, label, share in rivals):
                kept.append(span)
            best = [b for b in best if b[1] >= first] + [(first, last, span[0], span[3])]
        return sorted(set(kept))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_words``, ``places`` of
    phrases and ``spans`` of notices, as :meth:`LicenceAutomaton.scan` gives
    them. Null texts count as empty and have neither."""
    automaton = LicenceAutomaton(phrases, notices)

    @F.pandas_udf("n_words long, places array<struct<label:string,word:long>>, "
                  "spans array<struct<label:string,first:long,last:long,share:double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            tokens = words(text)
            places, spans = automaton.scan(tokens)
            out.append((len(tokens), [dict(zip(("label", "word"), p)) for p in places],
                        [dict(zip(("label", "first", "last", "share"), s)) for s in spans]))
        return pd.DataFrame(out, columns=["n_words", "places", "spans"])

    return docs.select("doc_id", scan("text").alias("_scan")).select("doc_id", "_scan.*")


def find_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named in every document, with the places of licence phrases.
    ``score`` is 1 where a phrase stands, else the largest share of a notice
    that the text holds."""
    found = scan_licenses(load(spark, base_dir, "documents"))
    named, stated = F.col("places.label"), F.col("spans.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, stated)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"))
