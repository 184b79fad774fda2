"""URL filter: rules indexed by their rarest literal word.

A rule names a host and the start of a path, such as ``example.org/news/``. It
fits that host and all its subdomains; of several fitting rules, the longest
decides. Where none fits, words of the host name do: hosts named after
gambling, adult content, advertising and the like are blocked.

Every rule, whatever its form, is a regular expression plus the whole words
that any URL it matches must hold. It is filed under the one of these words
that fewest URLs hold. The words of a URL fetch the rules filed under them, and
only those run their expression. All of it is one projection: no URL is
shuffled, and the index is a constant as long as the list of rules.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcrate.llm.common import load

SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

#: Words that block a host when no site rule fits.
HOST_WORDS = ("ads", "adserver", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pills", "poker",
              "porn", "sex", "slots", "spam", "tracker", "viagra", "xxx")

WORD = "[0-9A-Za-z]+"


class Rule(NamedTuple):
    """``pattern`` is searched in host and path; ``words`` stand in every match."""

    name: str | None
    verdict: str
    length: int
    pattern: str
    words: tuple[str, ...]


def site_rule(text: str, verdict: str) -> Rule:
    """Rule for a host with its subdomains and the start of a path. The last word
    of the path may go on in a URL, so it is no whole word of it."""
    whole = re.findall(f"{WORD}(?![0-9A-Za-z]|$)", text)
    return Rule(text, verdict, len(text), rf"^(?:[^/]*\.)?{re.escape(text)}", tuple(whole))


def word_rule(word: str) -> Rule:
    """Rule that blocks hosts with ``word`` between other characters than letters and digits."""
    return Rule(None, "block", len(word), rf"^[^/]*(?<![0-9A-Za-z]){word}(?![0-9A-Za-z])", (word,))


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _words(site: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(site, F.lit(WORD), 0))


def index_rules(rules: Iterable[Rule], frequency: Mapping[str, int]) -> list[list[dict]]:
    """Rules by the CRC-32 of their rarest word, modulo the number of slots. A
    rule without a whole word is filed under the empty word."""
    rules = list(rules)
    slots: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        word = min(rule.words, key=lambda w: (frequency.get(w, 0), w), default="")
        entry = {"word": word, "name": rule.name, "verdict": rule.verdict, "length": rule.length, "pattern": rule.pattern}
        slots[crc32(word.encode()) % len(slots)].append(entry)
    return slots


def judge_urls(pages: DataFrame, sites: Mapping[str, str] = SITE_RULES, words: Iterable[str] = HOST_WORDS) -> DataFrame:
    """``pages`` (url) with ``host``, ``path``, ``rule`` (the longest site rule
    that fits, else null) and ``verdict``: ``allow`` or ``block``. Of equally
    long rules, one that blocks wins.

    A null URL, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows stay. Columns of ``pages`` with one of the four new
    names are replaced. The rules are held by every executor."""
    rules = [*(site_rule(*r) for r in sites.items()), *map(word_rule, words)]
    url = F.col("url")
    known = F.array(*[F.lit(w) for w in sorted({w for r in rules for w in r.words})]).cast("array<string>")
    found = pages.select(F.explode(F.array_intersect(_words(F.concat(url_host(url), url_path(url))), known)).alias("word"))
    slots = index_rules(rules, {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()})
    index = F.from_json(F.lit(json.dumps(slots)), "array<array<struct<word string, name string, verdict string, length int, pattern string>>>")

    site = F.concat("host", "path")
    filed = F.transform(F.concat(F.array(F.lit("")), _words(site)), lambda word: F.filter(
        F.get(index, (F.crc32(word) % len(slots)).cast("int")),
        lambda rule: (rule["word"] == word) & F.regexp_like(site, rule["pattern"])))
    best = F.array_max(F.transform(F.filter("_fits", lambda r: r["name"].isNotNull()),
                                   lambda r: F.struct(r["length"], r["verdict"], r["name"])))
    rest = F.when(F.size("_fits") > 0, "block").otherwise("allow")
    return (pages.withColumns({"host": url_host(url), "path": url_path(url)})
            .withColumn("_fits", F.flatten(filed)).withColumn("_best", best)
            .withColumns({"rule": F.col("_best.name"), "verdict": F.coalesce("_best.verdict", rest)})
            .drop("_fits", "_best"))


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(load(spark, base_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
