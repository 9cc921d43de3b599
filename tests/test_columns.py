"""The shared column expressions agree with plain-Python versions of their rules.

Every case is evaluated by Spark and compared with a direct Python statement
of the same rule, over every day of several years or every combination of
small, deliberately awkward inputs.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from shoplens.functions import FIVE_CHANNELS, FOUR_CHANNELS, at, channel_tests, safe_ratio, sunday_week, tag_is


def test_sunday_week_matches_strftime_on_every_day(spark):
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(dt.date(2011, 12, 25)), F.lit(dt.date(2016, 1, 10)))).alias("d")
    )
    rows = days.select("d", sunday_week(F.col("d").cast("timestamp_ntz")).alias("wk")).collect()
    assert len(rows) > 1400
    for r in rows:
        assert r.wk == int(r.d.strftime("%U")), r.d


def test_sunday_week_ignores_the_time_of_day(spark):
    df = spark.createDataFrame([("2013-01-05 23:59:59",), ("2013-01-06 00:00:00",)], "t string")
    got = [r.wk for r in df.select(sunday_week(F.col("t").cast("timestamp_ntz")).alias("wk")).collect()]
    assert got == [0, 1]


# Tags as a tracking system might send them: padded, mixed case, empty, missing.
TAGS = ["gsearch", " gsearch", "GSearch ", "g search", "gsearch2", "", None, "nonbrand", " NONBRAND\t"]


def test_tag_is_trims_and_ignores_case(spark):
    df = spark.createDataFrame([(t,) for t in TAGS], "tag string")
    got = {r.tag: r.hit for r in df.select("tag", tag_is("tag", "gsearch").alias("hit")).collect()}
    for tag in TAGS:
        # trim removes spaces only (the SQL default), not tabs.
        expected = None if tag is None else tag.strip(" ").lower() == "gsearch"
        assert got[tag] == expected, tag


def test_safe_ratio(spark):
    cases = [(1, 2), (0, 5), (3, 0), (None, 1), (1, None), (0, 0), (7, 7)]
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    rows = spark.createDataFrame(cases, schema).select("a", "b", safe_ratio("a", "b").alias("r")).collect()
    for r in rows:
        expected = None if r.a is None or r.b in (None, 0) else r.a / r.b
        assert r.r == expected, (r.a, r.b)
    assert spark.range(1).select(safe_ratio(F.lit(1), F.lit(3)).alias("r")).schema["r"].dataType == DoubleType()


def _five(source, campaign, referer):
    def norm(v):
        return None if v is None else v.strip(" ").lower()

    s, c = norm(source), norm(campaign)
    return {
        "gsearch_nonbrand": s == "gsearch" and c == "nonbrand",
        "bsearch_nonbrand": s == "bsearch" and c == "nonbrand",
        "brand_search": c == "brand",
        "organic_search": source is None and referer is not None,
        "direct_type_in": source is None and referer is None,
    }


def _four(source, campaign, referer):
    s = None if source is None else source.strip(" ").lower()
    return {
        "gsearch_paid": s == "gsearch",
        "bsearch_paid": s == "bsearch",
        "organic_search": source is None and referer is not None,
        "direct_type_in": source is None and referer is None,
    }


def test_channel_tests_match_their_definitions(spark):
    sources = ["gsearch", "BSEARCH ", "socialbook", None]
    campaigns = ["nonbrand", " Brand", "pilot", None]
    referers = ["https://www.gsearch.com", None]
    combos = list(itertools.product(sources, campaigns, referers))
    schema = StructType([StructField(n, StringType()) for n in ("utm_source", "utm_campaign", "http_referer")])
    df = spark.createDataFrame(combos, schema)
    for kind, rule in ((FIVE_CHANNELS, _five), (FOUR_CHANNELS, _four)):
        tests = channel_tests(kind)
        rows = df.select("utm_source", "utm_campaign", "http_referer", *[c.alias(n) for n, c in tests.items()]).collect()
        assert len(rows) == len(combos)
        for r in rows:
            expected = rule(r.utm_source, r.utm_campaign, r.http_referer)
            assert {n: r[n] for n in tests} == expected, (kind, r)


def test_date_literal_is_midnight_in_every_session_zone(spark):
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.add(spark.range(1).select(at("2012-04-12").cast("string").alias("t")).first().t)
        assert seen == {"2012-04-12 00:00:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
