"""Url parts and fixed rules against plain Python, and verdicts of mined rules."""

from __future__ import annotations

import re
from itertools import combinations

from pyspark.sql import functions as F

from plantpulse.llm.url_filter import filter_urls, mine_url_rules, url_tokens

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def expected(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    best = None
    for rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            best = max(best or "", rule, key=len)
    return host, path, best


def test_rules_and_mined_verdicts(spark):
    urls = [None, "", "no scheme", "http://", "http://A.Example.NET/en/1?x#y", "https://example.net/en", "http://x.net",
            "http://net/a", "http://xnet/a", "http://example.com/de/", "ftp://m.example.com?/de/", "http://É.org/fr/a://b/",
            "http://a.org#/fr/", "a\nb://c.org/fr/x"]
    urls += [f"http://spam.example.net/x/{i}" for i in range(60)] + [f"http://good.example.org/fr/{i}" for i in range(60)]
    urls += ["http://spam.example.com/x/1", "http://good.example.com/fr/2"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in filter_urls(pages).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = expected(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rule is None or rows[i].verdict == RULES[rule]
    assert [rows[len(urls) - 2].verdict, rows[len(urls) - 1].verdict, rows[0].verdict] == ["block", "allow", "allow"]


def test_long_combinations_and_domains(spark):
    """Only all four tokens together are blocked, so no shorter combination is a rule for that."""
    baskets = [(list("abcd"), "block")] * 40 + [(list(c), "allow") for c in combinations("abcd", 3)] * 40
    rules = mine_url_rules(spark.createDataFrame(baskets, "tokens array<string>, verdict string")).collect()
    assert [sorted(r.tokens) for r in rules if r.verdict == "block"] == [list("abcd")]
    tokens = spark.range(1).select(url_tokens(F.lit("m.example.net"), F.lit("/en/1")), url_tokens(F.lit("net"), F.lit("/")))
    assert [set(t) for t in tokens.first()] == [
        {"host:m", "host:example", "host:net", "domain:example.net", "path:en", "path:1"}, {"host:net"}]


def test_many_shared_segments(spark):
    """Twenty segments that always occur together count as one, also in urls that have only some of them."""
    deep = "/".join(f"s{i}" for i in range(20))
    urls = [f"http://spam.example.net/{deep}/{i}" for i in range(200)] + [f"http://a{i}.org/fr/x" for i in range(100)]
    urls += [f"http://b.example.com/{deep}/x"] * 3 + ["http://c.other.com/s3/s7", "http://c.other.com/s/x", None, None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = [r.verdict for r in sorted(filter_urls(pages).collect(), key=lambda r: r.page_id)]
    assert verdicts == ["block"] * 200 + ["allow"] * 100 + ["block"] * 4 + ["allow"] * 3


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
