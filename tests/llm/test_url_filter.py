"""URL rules against a plain reading of them.  The urls are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from goldleaf.llm.url_filter import Cascade, filter_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow"}
URLS = [
    None,
    "",
    "no-scheme.org/es/",
    "https://Example.ORG/es/1?x=/en/",
    "https://www.example.org/en/12",
    "https://www.example.org/en/2#top",
    "https://notexample.org/es/1",
    "http://a.b.com/fr/x",
    "http://a.b.com/FR/x",
    "http://a.b.net",
    "http://org/",
    "http://org",
]


def _expected(url: str | None) -> tuple[str, str, str | None, str]:
    rest = (url or "").partition("://")[2]
    cut = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule in RULES:
        domain, slash, start = rule.partition("/")
        if (host == domain or host.endswith("." + domain)) and path.startswith(slash + start):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id int, url string, host string")
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    rows = filter_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [_expected(u) for u in URLS]


def test_cascade_is_exact_on_its_universe(spark):
    keys = spark.range(60000).select("id", F.xxhash64("id").alias("key"))
    cascade = Cascade.build(keys.where("id % 7 = 0"), keys)
    assert len(cascade.levels) > 1
    listed = keys.where(cascade.first_listed()(F.array("key")) == 0)
    assert sorted(r.id for r in listed.collect()) == list(range(0, 60000, 7))


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([], "page_id int, url string")
    rules = spark.createDataFrame([], "rule string, verdict string")
    assert filter_urls(pages, rules).count() == 0
    one = spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string")
    assert filter_urls(one, rules).first().verdict == "allow"
