"""Per-session roll-ups of the pageview table.

The pageview table is the largest table and one crawler session can own a
large share of it, so every roll-up here is a ``groupBy(website_session_id)``
with only mergeable aggregates (min, max, min_by, counts, flag maxima). Spark
aggregates each map partition first, so a hot session leaves each map task as
a single partial row and never lands whole in one reducer. Exact distinct
counts are planned by Spark as an extra partial-aggregation level keyed by
(session, value), which is equally skew-safe.

"First" and "last" always mean lowest and highest ``website_pageview_id``,
never earliest ``created_at``: some views are recorded late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import url_in

SID = "website_session_id"
VID = "website_pageview_id"
URL = "pageview_url"


def distinct_views(pageviews: DataFrame, columns: Sequence[str | Column] = (SID, URL)) -> DataFrame:
    """One row per view id, with ``website_pageview_id`` and ``columns``.

    Rows that share a view id are identical copies, so a distinct over the id
    and the columns a report needs keeps exactly one row per view. With every
    column a grouping key this is a hash aggregation, run map-side first, so a
    view copied many times leaves each map task as one row. (``dropDuplicates``
    on the id alone would carry the string columns through ``first()`` and
    sort every partition instead.)
    """
    return pageviews.select(VID, *columns).distinct()


def of_sessions(rolled: DataFrame, sessions: DataFrame) -> DataFrame:
    """The rows of ``rolled``, which has few rows per session, that belong to the given sessions."""
    return rolled.join(sessions.select(SID), SID, "left_semi")


def roll_up_cohort(pageviews: DataFrame, sessions: DataFrame, roll_up: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``roll_up(pageviews)`` for the given sessions only, reading and shuffling little beyond their views.

    Session ids rise over time, so the lowest and highest id of a cohort from
    a few weeks already leave out most views before the shuffle. The join then
    keeps the cohort's own. ``roll_up`` sees the session id wrapped in a
    struct: grouping by it needs an exchange after the join, before which
    each task aggregates its part, so that adaptive execution may split a
    session with very many views. With the plain id Spark would reuse the
    join's partitioning and bring all views of a session to one task.
    """
    span = sessions.agg(F.min(SID).alias("low"), F.max(SID).alias("high"))
    near = pageviews.where(F.col(SID).between(span.select("low").scalar(), span.select("high").scalar()))
    views = near.join(sessions.select(SID), SID, "left_semi").withColumn(SID, F.struct(SID))
    return roll_up(views).withColumn(SID, F.col(SID)[SID])


def landings(pageviews: DataFrame, where: Column | None = None) -> DataFrame:
    """``website_session_id, first_pageview_id, landing_page`` among views passing ``where``.

    The filter applies before the minimum is taken, so a session whose early
    views fail it lands on a later page. A filter on plain columns reaches
    the Parquet scan.
    """
    views = pageviews if where is None else pageviews.where(where)
    # The lowest id per URL first: picking a string straight from the views would sort them all.
    by_url = views.groupBy(SID, URL).agg(F.min(VID).alias("_first"))
    return by_url.groupBy(SID).agg(
        F.min("_first").alias("first_pageview_id"),
        F.min_by(URL, "_first").alias("landing_page"),
    )


def step_flag(urls: str | Iterable[str]) -> Column:
    """1 when the view's URL is exactly one of ``urls``, else 0."""
    urls = [urls] if isinstance(urls, str) else list(urls)
    return F.when(url_in(URL, urls), F.lit(1)).otherwise(F.lit(0))


def session_rollup(
    pageviews: DataFrame,
    *,
    landing_where: Column | None = None,
    last_id: bool = False,
    landing_time: bool = False,
    view_count: bool = False,
    url_count: bool = False,
    one_view: bool = False,
    flags: Mapping[str, str | Iterable[str]] | None = None,
) -> DataFrame:
    """One row per session seen in ``pageviews``.

    A first level per (session, URL), or per view when only views are counted,
    holds only ids, counts and times, so the level over every view is a hash
    aggregation; repeated view rows are dropped first when URLs and views are
    both counted, so no two exact distinct counts (an ``Expand``) are planned.

    Columns: ``website_session_id, first_pageview_id, landing_page`` and on
    request ``landing_at`` (the landing view's ``created_at``),
    ``last_pageview_id``, ``pageviews`` (distinct view ids), ``one_view``
    (whether the lowest and highest view id are the same, which repeated rows
    cannot change and which needs no count),
    ``distinct_urls`` and one 0/1 column per entry of ``flags`` (whether any
    view hit one of its URLs, in any order).

    With ``landing_where`` the first view and landing page are taken among
    the views passing it, while counts and flags still cover *all* views of
    the session; sessions without a passing view get a NULL
    ``first_pageview_id``, for the caller to drop.
    """
    if view_count and not url_count and not one_view:
        return _rollup_by_view(pageviews, landing_where, last_id, landing_time, flags or {})
    rolled = _rollup_by_url(pageviews, landing_where, last_id, landing_time, view_count, one_view, flags or {})
    return rolled if url_count else rolled.drop("distinct_urls")


def _rollup_by_url(
    pageviews: DataFrame,
    landing_where: Column | None,
    last_id: bool,
    landing_time: bool,
    view_count: bool,
    one_view: bool,
    flags: Mapping[str, str | Iterable[str]],
) -> DataFrame:
    """``session_rollup`` in two levels: first per (session, URL), then per session.

    The first level holds only fixed-width values (ids, counts, a time), so
    it is a hash aggregation over every view, reduced map-side; the landing
    URL (a string ``min_by``) is chosen in the second level, over one row
    per distinct URL of a session. A session's first view is the first view
    of one of its URLs, so the results equal a one-level roll-up.
    """
    source = pageviews
    if view_count:
        # Repeated view rows are dropped first (a shuffle by view id, which no
        # session can skew); the landing filter is evaluated before, so only
        # the columns used are kept.
        kept = [SID, URL, *(["created_at"] if landing_time else [])]
        if landing_where is not None:
            kept.append(landing_where.alias("_passes"))
            landing_where = F.col("_passes")
        source = distinct_views(pageviews, kept)
    order_key = F.col(VID) if landing_where is None else F.when(landing_where, F.col(VID))
    per_url = [F.min(order_key).alias("_first")]
    if landing_time:
        per_url.append(F.min_by("created_at", order_key).alias("_first_at"))
    if last_id or one_view:
        per_url.append(F.max(VID).alias("_last"))
    if one_view:
        per_url.append(F.min(VID).alias("_lowest"))
    if view_count:
        per_url.append(F.count(F.lit(1)).alias("_views"))
    by_url = source.groupBy(SID, URL).agg(*per_url)
    aggs = [F.min("_first").alias("first_pageview_id"), F.min_by(URL, "_first").alias("landing_page")]
    if landing_time:
        aggs.append(F.min_by("_first_at", "_first").alias("landing_at"))
    if last_id:
        aggs.append(F.max("_last").alias("last_pageview_id"))
    if one_view:
        aggs.append((F.min("_lowest") == F.max("_last")).alias("one_view"))
    if view_count:
        aggs.append(F.sum("_views").alias("pageviews"))
    aggs.append(F.count(URL).alias("distinct_urls"))
    for name, urls in flags.items():
        aggs.append(F.max(step_flag(urls)).cast("int").alias(name))
    return by_url.groupBy(SID).agg(*aggs)


def _rollup_by_view(
    pageviews: DataFrame,
    landing_where: Column | None,
    last_id: bool,
    landing_time: bool,
    flags: Mapping[str, str | Iterable[str]],
) -> DataFrame:
    """``session_rollup`` when distinct views are counted: first per view, then per session.

    Grouping by (session, view id, URL) keeps one row per view (repeated rows
    are copies) with fixed-width values only, so this level is a hash
    aggregation; the landing URL (a string ``min_by``) is chosen in the
    per-session level. This is the same two shuffles that an exact distinct
    count plans, with one sort-based level instead of two.
    """
    order_key = F.col(VID) if landing_where is None else F.when(landing_where, F.col(VID))
    per_view = [F.min(order_key).alias("_first")]
    if landing_time:
        per_view.append(F.min_by("created_at", order_key).alias("_first_at"))
    views = pageviews.groupBy(SID, VID, URL).agg(*per_view)
    aggs = [F.min("_first").alias("first_pageview_id"), F.min_by(URL, "_first").alias("landing_page")]
    if landing_time:
        aggs.append(F.min_by("_first_at", "_first").alias("landing_at"))
    if last_id:
        aggs.append(F.max(VID).alias("last_pageview_id"))
    aggs.append(F.count(VID).alias("pageviews"))
    for name, urls in flags.items():
        aggs.append(F.max(step_flag(urls)).cast("int").alias(name))
    return views.groupBy(SID).agg(*aggs)


def session_step_flags(pageviews: DataFrame, flags: Mapping[str, str | Iterable[str]]) -> DataFrame:
    """``website_session_id`` and one 0/1 "ever saw" column per flag."""
    return pageviews.groupBy(SID).agg(
        *[F.max(step_flag(urls)).cast("int").alias(name) for name, urls in flags.items()]
    )
