"""Reusable column expressions: tag matching, channels, calendar buckets, ratios."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing pages compared in the home-page test: the control first, then the variant.
LANDING_TEST_PAGES = ("/home", "/lander-1")

# Detail pages of the four products, in product id order (1 to 4).
PRODUCT_PAGES = (
    "/the-original-plush-otter",
    "/the-sweetheart-fox",
    "/the-birthday-panda",
    "/the-pocket-koala",
)

# Checkout funnel of the page study, one URL per step, in the order a buyer walks it.
CHECKOUT_STEPS = (
    "/products",
    "/the-original-plush-otter",
    "/cart",
    "/shipping",
    "/billing",
    "/thank-you-for-your-order",
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at(moment: str) -> Column:
    """A zone-free timestamp literal such as ``at('2012-04-12')`` (midnight).

    Casting a string to ``timestamp_ntz`` is independent of the session time
    zone and is constant-folded, so comparisons with it reach the Parquet scan
    as pushed filters.
    """
    return F.lit(moment).cast("timestamp_ntz")


def clean_tag(c: str | Column) -> Column:
    """A campaign tag as reported: trimmed of surrounding white space (tabs and line breaks too) and lower-cased."""
    return F.lower(F.trim(col_of(c), F.lit(" \t\n\v\f\r")))


def tag_is(c: str | Column, value: str) -> Column:
    """True when the tag equals ``value`` after trimming and ignoring case; NULL for a NULL tag."""
    return clean_tag(c) == F.lit(value.strip().lower())


def url_in(c: str | Column, urls: Iterable[str]) -> Column:
    """Exact, whole, case-sensitive URL membership."""
    urls = list(urls)
    return col_of(c) == urls[0] if len(urls) == 1 else col_of(c).isin(urls)


def gsearch_nonbrand() -> Column:
    """The usual paid-search cohort: source gsearch, campaign nonbrand."""
    return tag_is("utm_source", "gsearch") & tag_is("utm_campaign", "nonbrand")


def _five_channels() -> dict[str, Column]:
    source, referer = F.col("utm_source"), F.col("http_referer")
    return {
        "gsearch_nonbrand": tag_is(source, "gsearch") & tag_is("utm_campaign", "nonbrand"),
        "bsearch_nonbrand": tag_is(source, "bsearch") & tag_is("utm_campaign", "nonbrand"),
        "brand_search": tag_is("utm_campaign", "brand"),
        "organic_search": source.isNull() & referer.isNotNull(),
        "direct_type_in": source.isNull() & referer.isNull(),
    }


def _four_channels() -> dict[str, Column]:
    source, referer = F.col("utm_source"), F.col("http_referer")
    return {
        "gsearch_paid": tag_is(source, "gsearch"),
        "bsearch_paid": tag_is(source, "bsearch"),
        "organic_search": source.isNull() & referer.isNotNull(),
        "direct_type_in": source.isNull() & referer.isNull(),
    }


FIVE_CHANNELS = "five"
FOUR_CHANNELS = "four"


def channel_tests(kind: str = FIVE_CHANNELS) -> dict[str, Column]:
    """Independent channel predicates over session columns.

    The tests overlap on purpose (a NULL-source session with campaign
    ``brand`` is both brand and organic or direct) and other paid sources match
    none, so each channel is its own predicate rather than one label.
    A NULL outcome means "not in the channel".
    """
    if kind == FIVE_CHANNELS:
        return {k: F.coalesce(v, F.lit(False)) for k, v in _five_channels().items()}
    if kind == FOUR_CHANNELS:
        return {k: F.coalesce(v, F.lit(False)) for k, v in _four_channels().items()}
    raise ValueError(f"unknown channel set {kind!r}")


def channel_label() -> Column:
    """One channel name per session, the first rule that holds winning.

    Unlike :func:`channel_tests`, whose channels overlap, this gives every
    session exactly one of ``paid_nonbrand``, ``paid_brand``, ``paid_other``
    (a tagged source with another or no campaign; a campaign without a source
    was not paid for), ``organic_search`` (no
    source, a referer) and ``direct_type_in`` (neither), for reports that
    follow a visitor from one channel to another.
    """
    source, referer = F.col("utm_source"), F.col("http_referer")
    return (
        F.when(source.isNotNull() & tag_is("utm_campaign", "nonbrand"), F.lit("paid_nonbrand"))
        .when(source.isNotNull() & tag_is("utm_campaign", "brand"), F.lit("paid_brand"))
        .when(source.isNotNull(), F.lit("paid_other"))
        .when(referer.isNotNull(), F.lit("organic_search"))
        .otherwise(F.lit("direct_type_in"))
    )


def touch_channel() -> Column:
    """One channel per session by its source: the cleaned ``utm_source``, else organic search or direct type-in."""
    unpaid = F.when(F.col("http_referer").isNotNull(), F.lit("organic_search")).otherwise(F.lit("direct_type_in"))
    return F.coalesce(clean_tag("utm_source"), unpaid)


def calendar_year(c: str | Column = "created_at") -> Column:
    return F.year(col_of(c))


def calendar_month(c: str | Column = "created_at") -> Column:
    return F.month(col_of(c))


def calendar_quarter(c: str | Column = "created_at") -> Column:
    return F.quarter(col_of(c))


def sunday_week(c: str | Column = "created_at") -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the year's first Sunday form week 0, so a week spanning New
    Year is split in two. This is ``strftime('%U')``; ``weekofyear`` (ISO,
    Monday-first) and ``date_trunc('week')`` give different buckets.
    """
    c = col_of(c)
    return F.floor((F.dayofyear(c) + F.lit(7) - F.dayofweek(c)) / F.lit(7)).cast("int")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Fractional division as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))
