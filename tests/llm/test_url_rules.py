"""URL rules against a plain search through all of them."""

from __future__ import annotations

import os
import re

from textcrate.llm import url_rules
from textcrate.llm.common import load

RULES = {**url_rules.SITE_RULES, "a.b/": "allow", "b/xyz/": "block", "net/x.y": "block", "net/": "allow"}


def judged(url: str | None, rules: dict[str, str]) -> tuple:
    """Host, path, rule and verdict, trying every rule."""
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), verdict, r) for r, verdict in rules.items()
            if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    named = set(re.split("[^0-9a-z]", host)) & set(url_rules.HOST_WORDS)
    return (host, path, max(fits)[2], max(fits)[1]) if fits else (host, path, None, "block" if named else "allow")


URLS = [None, "", "no scheme", "://", "http://ORG/", "http://org", "http://x.org?q=/", "https://Example.org/es/a", "https://example.org/es",
        "https://m.example.org/en/1999#x", "https://m.example.org/en/2", "ftp://notexample.org/es/", "http://a.com/fr/x://b.com/de/",
        "http://com/de/", "http://a.com/DE/", "http://my-casino.com/en/", "http://casinoroyal.com/", "http://casino.org/x", "http://a.b/xyz/",
        "http://net/x.yz", "http://É.NET/é", "http://net:80/", "http://x.net/\nx", "HTTP://b.net/" + "long/" * 20_000]


def test_rules_match_a_plain_search(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS[:3])], "page_id long, url string, host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, RULES).collect()}
    assert got == {i: judged(u, RULES) for i, u in enumerate(URLS + URLS[:3])}
    assert url_rules.judge_urls(pages.limit(0)).columns == ["page_id", "url", "host", "path", "rule", "verdict"]


def test_every_page_is_judged(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = url_rules.filter_urls(spark, base)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    want = [(r["page_id"], *judged(r["url"], url_rules.SITE_RULES)) for r in load(spark, base, "pages").collect()]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_rules_are_filed_under_their_rarest_word():
    rules = [url_rules.site_rule("example.org/en/1", "block"), url_rules.site_rule("/x", "allow")]
    assert rules[0].words == ("example", "org", "en") and rules[1].words == ()
    filed = {e["name"]: e["word"] for slot in url_rules.index_rules(rules, {"example": 5, "org": 9, "en": 7}) for e in slot}
    assert filed == {"example.org/en/1": "example", "/x": ""}
