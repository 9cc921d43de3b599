"""Pages, landings and bounces.

A session *lands* on the URL of its lowest-id view among the views passing
a filter; its *depth* counts all of its views with no filter, either as
distinct URLs (a reload still bounces) or as distinct view ids (a reload is
no bounce). Landing, depth and flags come out of one per-session aggregation
of the pageview table (``session_rollup``), instead of a minimum, a join back
for the URL and a third pass for the depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    LANDING_TEST_PAGES,
    PRODUCT_PAGES,
    at,
    calendar_month,
    calendar_year,
    channel_label,
    gsearch_nonbrand,
    safe_ratio,
    sunday_week,
    url_in,
)
from shoplens.operators import distinct_views, first_view_id, landings, roll_up_cohort, session_rollup

SID = "website_session_id"
VID = "website_pageview_id"
URL = "pageview_url"

DEPTH_MEASURES = ("distinct_urls", "pageviews")


def _before(before: str) -> Column:
    return F.col("created_at") < at(before)


def top_pages(pageviews: DataFrame, *, before: str = "2012-06-09") -> DataFrame:
    """Views per exact URL before ``before``, most viewed first.

    The count column is named ``sessions``, as existing dashboards expect,
    although it counts distinct view ids, not sessions.
    """
    return (
        pageviews.where(_before(before))
        .groupBy(URL)
        .agg(F.count_distinct(VID).alias("sessions"))
        .orderBy(F.desc("sessions"), URL)
    )


def session_first_pageview(pageviews: DataFrame, *, before: str = "2012-06-12") -> DataFrame:
    """Lowest view id per session among views before ``before`` (the filter applies first)."""
    return pageviews.where(_before(before)).groupBy(SID).agg(F.min(VID).alias("first_pageview_id"))


def session_landing_page(pageviews: DataFrame, *, before: str = "2012-06-12") -> DataFrame:
    """URL of each session's lowest-id view among views before ``before``."""
    return landings(pageviews, _before(before)).select(SID, "landing_page")


def top_entry_pages(pageviews: DataFrame, *, before: str = "2012-06-12") -> DataFrame:
    """Sessions landing on each exact URL among views before ``before``, largest first."""
    return (
        landings(pageviews, _before(before))
        .groupBy("landing_page")
        .agg(F.count(F.lit(1)).alias("sessions_hitting_this_landing_page"))
        .orderBy(F.desc("sessions_hitting_this_landing_page"), "landing_page")
    )


def session_depth(
    pageviews: DataFrame, *, before: str = "2012-06-14", measure: str = "distinct_urls"
) -> DataFrame:
    """Landing page (views before ``before``) and depth over *all* views of each landing session."""
    if measure not in DEPTH_MEASURES:
        raise ValueError(f"measure must be one of {DEPTH_MEASURES}, not {measure!r}")
    rolled = session_rollup(
        pageviews,
        landing_where=_before(before),
        view_count=measure == "pageviews",
        url_count=measure == "distinct_urls",
    )
    return rolled.where(F.col("first_pageview_id").isNotNull()).select(
        SID, "landing_page", F.col(measure).alias("page_cnt")
    )


def bounce_rate(pageviews: DataFrame, *, page: str = "/home", before: str = "2012-06-14") -> DataFrame:
    """One row: sessions landing on ``page``, those with a single distinct URL, and their share."""
    landed = session_depth(pageviews, before=before, measure="distinct_urls").where(F.col("landing_page") == page)
    totals = landed.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("page_cnt") == 1).alias("bounced_sessions"),
    )
    return totals.withColumn("bounce_rate", safe_ratio("bounced_sessions", "sessions"))


def landing_bounce_test(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    before: str = "2012-07-28",
    pages: Sequence[str] = LANDING_TEST_PAGES,
    test_page: str = "/lander-1",
    cohort: Column | None = None,
) -> DataFrame:
    """Bounce rate per tested landing page after the test page first appeared.

    The cut-off is the lowest view id of ``test_page``, computed in the same
    plan; sessions land on their lowest view *above* it. A bounce is exactly
    one distinct view id, so a reload is no bounce.
    """
    cutoff = first_view_id(pageviews, test_page)
    members = sessions.where(_before(before) & (gsearch_nonbrand() if cohort is None else cohort)).select(SID)
    roll_up = partial(session_rollup, landing_where=F.col(VID) > cutoff, one_view=True)
    landed = roll_up_cohort(pageviews, members, roll_up).where(url_in("landing_page", pages))
    return (
        landed.groupBy("landing_page")
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.count_if(F.col("one_view")).alias("bounce_sessions"),
        )
        .withColumn("bounce_rate", safe_ratio("bounce_sessions", "total_sessions"))
        .orderBy("landing_page")
    )


def weekly_landing_trend(
    sessions: DataFrame,
    pageviews: DataFrame,
    *,
    start: str = "2012-06-01",
    end: str = "2012-08-31",
    pages: Sequence[str] = LANDING_TEST_PAGES,
    cohort: Column | None = None,
) -> DataFrame:
    """Weekly landings on the control and variant page with their pooled one-pageview bounce rate.

    Each session lands once, on its lowest-id view, and is bucketed by that
    view's time (Sunday-first weeks within the calendar year).
    """
    control, variant = pages
    window = (F.col("created_at") >= at(start)) & (F.col("created_at") < at(end))
    members = sessions.where(window & (gsearch_nonbrand() if cohort is None else cohort)).select(SID)
    roll_up = partial(session_rollup, landing_time=True, one_view=True)
    landed = roll_up_cohort(pageviews, members, roll_up).where(url_in("landing_page", pages))
    return (
        landed.groupBy(calendar_year("landing_at").alias("yr"), sunday_week("landing_at").alias("wk"))
        .agg(
            F.min(F.to_date("landing_at")).alias("week_start_date"),
            F.count_if(F.col("landing_page") == control).alias("home_sessions"),
            F.count_if(F.col("landing_page") == variant).alias("lander_sessions"),
            safe_ratio(F.count_if(F.col("one_view")), F.count(F.lit(1))).alias("bounce_rate"),
        )
        .orderBy("yr", "wk")
        .drop("yr", "wk")
    )


def monthly_landing_bounce(pageviews: DataFrame) -> DataFrame:
    """Monthly landings and one-pageview bounce rate per landing URL, over all views."""
    landed = session_rollup(pageviews, landing_time=True, one_view=True)
    return (
        landed.groupBy(calendar_year("landing_at").alias("yr"), calendar_month("landing_at").alias("mo"), "landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("one_view")).alias("bounced_sessions"),
        )
        .withColumn("bounce_rate", safe_ratio("bounced_sessions", "sessions"))
        .orderBy("yr", "mo", "landing_page")
    )


def _landing_bounce_by(sessions: DataFrame, pageviews: DataFrame, segment: Column) -> DataFrame:
    """Landings and one-pageview bounce rate per landing URL and a session-level ``segment``.

    Pageviews are rolled up to one row per session before the session's
    segment is joined on, so the join moves one narrow row per session on each
    side. Views of a session missing from ``website_sessions`` keep a NULL
    segment, so the landings add up to those of ``monthly_landing_bounce``.
    """
    landed = session_rollup(pageviews, one_view=True)
    segments = sessions.select(SID, segment)
    key = segments.columns[1]
    return (
        landed.join(segments, SID, "left")
        .groupBy("landing_page", key)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("one_view")).alias("bounced_sessions"),
        )
        .withColumn("bounce_rate", safe_ratio("bounced_sessions", "sessions"))
        .orderBy("landing_page", key)
    )


def landing_bounce_by_device(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Landings and one-pageview bounce rate per landing URL and device type, over all views."""
    return _landing_bounce_by(sessions, pageviews, F.col("device_type"))


def landing_bounce_by_channel(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Landings and one-pageview bounce rate per landing URL and channel (``channel_label``), over all views."""
    return _landing_bounce_by(sessions, pageviews, channel_label().alias("channel"))


def approx_page_sessions_monthly(pageviews: DataFrame, *, lg_config_k: int = 14) -> DataFrame:
    """Exact distinct views and estimated distinct sessions per (year, month, URL).

    Session counts use mergeable HLL sketches (``hll_sketch_agg``; ``lg_config_k``
    14 gives about 0.8% relative standard error), so no session ids
    are shuffled for them. Repeated view rows are dropped first (a shuffle by
    view id) so the exact view count is a plain count: an exact distinct in
    the same aggregation would make Spark keep one sketch per view id.
    """
    return (
        distinct_views(pageviews, (SID, URL, "created_at"))
        .groupBy(calendar_year().alias("yr"), calendar_month().alias("mo"), URL)
        .agg(
            F.count(F.lit(1)).alias("pageviews"),
            F.hll_sketch_estimate(F.hll_sketch_agg(SID, lg_config_k)).cast("double").alias("sessions"),
        )
        .orderBy("yr", "mo", URL)
    )


# Funnel steps reported for a session's whole journey; detail and billing accept every variant page.
JOURNEY_FLAGS = {
    "saw_products": "/products",
    "saw_product_detail": PRODUCT_PAGES,
    "saw_cart": "/cart",
    "saw_shipping": "/shipping",
    "saw_billing": ("/billing", "/billing-2"),
    "saw_thankyou": "/thank-you-for-your-order",
}


def session_journey(pageviews: DataFrame) -> DataFrame:
    """Per session seen in the pageviews: first and last view, landing page, depth and funnel flags."""
    rolled = session_rollup(pageviews, last_id=True, view_count=True, url_count=True, flags=JOURNEY_FLAGS)
    return rolled.select(
        SID,
        "first_pageview_id",
        "last_pageview_id",
        "landing_page",
        "pageviews",
        "distinct_urls",
        *JOURNEY_FLAGS,
    )
