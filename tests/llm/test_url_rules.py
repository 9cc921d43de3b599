"""URL rules: how hand-written ones fit, and whether mined ones find a planted pattern."""

from __future__ import annotations

import random

from shoplens.llm.url_rules import ALLOW, BLOCK, Rule, judge_urls, matcher, mine_rules

RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
]
PAGES = "url string, page_id long, rule int, host int"


def test_the_longest_rule_wins(spark):
    expected = {
        "http://a.COM/x": ("a.com", "/x", "com/", ALLOW),
        "http://m.example.com/en/1?q=/": ("m.example.com", "/en/1", "example.com/en/", BLOCK),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "ftp://x.net/es/a://b.com/": ("x.net", "/es/a://b.com/", "net/es/", BLOCK),
        "http://x.net/ES/": ("x.net", "/ES/", None, None),
        "http://a.com?x=/": ("a.com", "", None, None),
        "http://a.com#top": ("a.com", "", None, None),
        "a\nb://x.com/\n#": ("x.com", "/\n", "com/", ALLOW),
        "x.com/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(url, i, 1, 2) for i, url in enumerate([*expected, None])], PAGES)
    found = {row["page_id"]: row for row in judge_urls(pages, RULES).collect()}
    assert len(found) == len(expected) + 1
    for i, (host, path, rule, verdict) in enumerate(expected.values()):
        row = found[i]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in (ALLOW, BLOCK)


def _urls(pick, count):
    """Made-up URLs; those with both ``casino`` and ``bonus`` are bad, either alone is fine."""
    words = ["casino", "bonus", "news", "shop", "help", "blog"]
    for i in range(count):
        path = pick.sample(words, 3)
        bad = {"casino", "bonus"} <= set(path)
        yield f"https://{pick.choice('abcdef')}.example.org/{'/'.join(path)}/{i}", BLOCK if bad else ALLOW


def test_mined_rules_judge_urls_that_they_have_not_seen(spark):
    pick = random.Random(3)
    rules = mine_rules(spark.createDataFrame([*_urls(pick, 3000)] * 2, "url string, verdict string"))
    assert any(set(rule.tokens) == {"casino", "bonus"} and rule.verdict == BLOCK for rule in rules)
    others = spark.createDataFrame([*_urls(pick, 1000)], "url string, verdict string")
    right = others.where(matcher(rules) == others["verdict"]).count()
    assert right >= 980


def test_long_urls_with_the_same_tokens_stay_cheap(spark):
    same = "/".join(f"part{i}" for i in range(60))
    labelled = spark.createDataFrame([(f"http://x.org/{same}/{i}", BLOCK) for i in range(200)], "url string, verdict string")
    assert 0 < len(mine_rules(labelled)) <= 2**8


def test_tables_without_labelled_urls(spark):
    pages = spark.createDataFrame([("http://x.org/", 1, 1, 1)], PAGES)
    assert [row["verdict"] for row in judge_urls(pages, RULES).collect()] == [ALLOW]
    assert judge_urls(pages.limit(0), RULES).collect() == []
