"""Traffic-source and channel reports: where sessions come from and how they convert.

Every report works at session grain. Orders are first reduced to one row per
session (``with_orders``), so per-period and per-channel figures are
conditional counts and sums over sessions: no ``count(distinct)`` over a
session/order join, hence no ``Expand`` that would copy each row once per
measure. Orders always fall in their *session's* period, whatever the order's
own time, and orders of sessions missing from ``website_sessions`` drop out.

Campaign tags are dirty (case and surrounding spaces vary), so tag tests and
tag reports go through ``tag_is`` / ``clean_tag``; referers are used as given.

Every report taking ``orders`` also accepts ``orders=None`` when
``sessions`` is a table that already carries ``n_orders`` and ``revenue``
(``operators.session_orders``), as the end-to-end studies do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import (
    FIVE_CHANNELS,
    FOUR_CHANNELS,
    at,
    calendar_month,
    calendar_quarter,
    calendar_year,
    channel_label,
    channel_tests,
    clean_tag,
    gsearch_nonbrand,
    safe_ratio,
    sunday_week,
    tag_is,
)
from shoplens.operators import count_orders, count_sessions, with_orders

SID = "website_session_id"
CREATED = "created_at"
REVENUE = "decimal(22,2)"


def _before(before: str) -> Column:
    return F.col(CREATED) < at(before)


def _cohort(sessions: DataFrame, before: str, cohort: Column | None) -> DataFrame:
    predicate = _before(before)
    return sessions.where(predicate & (gsearch_nonbrand() if cohort is None else cohort))


def top_traffic_sources(sessions: DataFrame, *, before: str = "2012-04-12") -> DataFrame:
    """Sessions per (source, campaign, referer) started before ``before``, largest first.

    Source and campaign are reported cleaned, so spellings that differ only in
    case or surrounding spaces form one group; NULL is a group of its own.
    """
    return (
        sessions.where(_before(before))
        .groupBy(
            clean_tag("utm_source").alias("utm_source"),
            clean_tag("utm_campaign").alias("utm_campaign"),
            F.col("http_referer"),
        )
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.desc("sessions"), "utm_source", "utm_campaign", "http_referer")
    )


def traffic_source_catalog(sessions: DataFrame, *, before: str = "2012-11-27") -> DataFrame:
    """Distinct attribution triples seen before ``before`` (tags cleaned, referer exact)."""
    return (
        sessions.where(_before(before))
        .select(
            clean_tag("utm_source").alias("utm_source"),
            clean_tag("utm_campaign").alias("utm_campaign"),
            "http_referer",
        )
        .distinct()
    )


def session_conversion(
    sessions: DataFrame, orders: DataFrame | None, *, before: str = "2012-04-14", cohort: Column | None = None
) -> DataFrame:
    """One row: cohort sessions, their orders and orders per session (default cohort gsearch nonbrand)."""
    facts = with_orders(_cohort(sessions, before, cohort), orders, ["website_session_id"])
    totals = facts.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    return totals.select("sessions", "orders", safe_ratio("orders", "sessions").alias("cvr"))


def weekly_sessions(
    sessions: DataFrame, *, before: str = "2012-05-10", cohort: Column | None = None
) -> DataFrame:
    """Cohort sessions per calendar year and Sunday-first week, labelled with the week's earliest session date."""
    return (
        _cohort(sessions, before, cohort)
        .groupBy(calendar_year().alias("yr"), sunday_week().alias("wk"))
        .agg(
            F.min(F.to_date(CREATED)).alias("week_start_date"),
            F.count(F.lit(1)).alias("sessions"),
        )
        .orderBy("yr", "wk")
    )


def conversion_by_device(
    sessions: DataFrame, orders: DataFrame | None, *, before: str = "2012-05-11", cohort: Column | None = None
) -> DataFrame:
    """Cohort sessions, orders and conversion per device type."""
    facts = with_orders(_cohort(sessions, before, cohort), orders, ["website_session_id", "device_type"])
    return (
        facts.groupBy("device_type")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").cast("bigint").alias("orders"))
        .withColumn("cvr", safe_ratio("orders", "sessions"))
    )


def weekly_sessions_by_device(
    sessions: DataFrame,
    *,
    start: str = "2012-04-15",
    end: str = "2012-06-09",
    devices: Sequence[str] = ("desktop", "mobile"),
    cohort: Column | None = None,
    as_written: bool = False,
) -> DataFrame:
    """Weekly cohort sessions with one count column per device, for sessions from ``start`` to ``end`` inclusive.

    ``end`` is a midnight, so only that instant of the last day counts. With
    ``as_written`` each cell is the 0/1 value that counting distinct values of
    a constant gives (a week with any such session shows 1), for comparison
    with reports that were computed that way.
    """
    predicate = F.col(CREATED).between(at(start), at(end)) & (gsearch_nonbrand() if cohort is None else cohort)

    def cell(device: str) -> Column:
        hit = F.col("device_type") == device
        if as_written:
            return F.count_distinct(F.when(hit, F.lit(1))).alias(f"{device}_sessions")
        return count_sessions(hit, f"{device}_sessions")

    return (
        sessions.where(predicate)
        .groupBy(calendar_year().alias("yr"), sunday_week().alias("wk"))
        .agg(F.min(F.to_date(CREATED)).alias("week_start_date"), *[cell(d) for d in devices])
        .orderBy("yr", "wk")
        .drop("yr", "wk")
    )


def weekly_search_portfolio(
    sessions: DataFrame, *, sources: Sequence[str] = ("gsearch", "bsearch"), devices: Sequence[str] = ("desktop", "mobile")
) -> DataFrame:
    """Weekly nonbrand paid-search sessions per source and device, with the second source's share of the first.

    For each Sunday-first week over the whole history: one session count per
    (source, device), e.g. ``gsearch_desktop_sessions``, and per device
    ``bsearch_pct_of_gsearch_desktop``, the second source's sessions over
    the first's (NULL in a week without sessions of the first). A week is
    labelled with the earliest date of its nonbrand sessions from either
    source. It shows whether the second engine keeps pace with the first on
    each device, which bid changes for one engine should be judged against.
    One aggregation over the sessions, no join.
    """
    first, second = sources
    nonbrand = tag_is("utm_campaign", "nonbrand") & (tag_is("utm_source", first) | tag_is("utm_source", second))
    cells: list[Column] = []
    shares: list[Column] = []
    for device in devices:
        on_device = F.col("device_type") == device
        for source in sources:
            cells.append(count_sessions(tag_is("utm_source", source) & on_device, f"{source}_{device}_sessions"))
        shares.append(
            safe_ratio(f"{second}_{device}_sessions", f"{first}_{device}_sessions").alias(
                f"{second}_pct_of_{first}_{device}"
            )
        )
    weekly = (
        sessions.where(nonbrand)
        .groupBy(calendar_year().alias("yr"), sunday_week().alias("wk"))
        .agg(F.min(F.to_date(CREATED)).alias("week_start_date"), *cells)
    )
    ordered = [c for device in devices for c in (f"{first}_{device}_sessions", f"{second}_{device}_sessions")]
    return weekly.select("yr", "wk", "week_start_date", *ordered, *shares).orderBy("yr", "wk").drop("yr", "wk")


def _monthly(facts: DataFrame, *aggs: Column) -> DataFrame:
    return facts.groupBy(calendar_year().alias("yr"), calendar_month().alias("mo")).agg(*aggs).orderBy("yr", "mo")


def monthly_source_conversion(
    sessions: DataFrame, orders: DataFrame | None, *, source: str = "gsearch", before: str = "2012-11-27"
) -> DataFrame:
    """Monthly sessions, orders and conversion of one paid source (any campaign)."""
    cohort = sessions.where(_before(before) & tag_is("utm_source", source))
    facts = with_orders(cohort, orders, ["website_session_id", "created_at"])
    return _monthly(
        facts, F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").cast("bigint").alias("orders")
    ).withColumn("conv_rate", safe_ratio("orders", "sessions"))


def monthly_campaign_split(
    sessions: DataFrame,
    orders: DataFrame | None,
    *,
    source: str = "gsearch",
    campaigns: Sequence[str] = ("nonbrand", "brand"),
    before: str = "2012-11-27",
) -> DataFrame:
    """Monthly sessions and orders of one source, split into a column pair per campaign."""
    cohort = sessions.where(_before(before) & tag_is("utm_source", source))
    facts = with_orders(cohort, orders, ["website_session_id", "created_at", "utm_campaign"])
    cells: list[Column] = []
    for campaign in campaigns:
        hit = tag_is("utm_campaign", campaign)
        cells += [count_sessions(hit, f"{campaign}_sessions"), count_orders(hit, f"{campaign}_orders")]
    return _monthly(facts, *cells)


def monthly_device_split(
    sessions: DataFrame,
    orders: DataFrame | None,
    *,
    devices: Sequence[str] = ("desktop", "mobile"),
    before: str = "2012-11-27",
    cohort: Column | None = None,
) -> DataFrame:
    """Monthly cohort sessions and orders, a column pair per device type."""
    facts = with_orders(_cohort(sessions, before, cohort), orders, ["website_session_id", "created_at", "device_type"])
    cells: list[Column] = []
    for device in devices:
        hit = F.col("device_type") == device
        cells += [count_sessions(hit, f"{device}_sessions"), count_orders(hit, f"{device}_orders")]
    return _monthly(facts, *cells)


def monthly_channel_sessions(sessions: DataFrame, *, before: str = "2012-11-27") -> DataFrame:
    """Monthly sessions in the four channels (gsearch paid, bsearch paid, organic, direct).

    Orders play no part, so the orders table is not read at all.
    """
    tests = channel_tests(FOUR_CHANNELS)
    return _monthly(
        sessions.where(_before(before)),
        *[count_sessions(test, f"{name}_sessions") for name, test in tests.items()],
    )


def monthly_conversion(sessions: DataFrame, orders: DataFrame | None, *, before: str = "2012-11-27") -> DataFrame:
    """Site-wide monthly sessions, orders and conversion rate."""
    facts = with_orders(sessions.where(_before(before)), orders, ["website_session_id", "created_at"])
    return _monthly(
        facts, F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").cast("bigint").alias("orders")
    ).withColumn("conversion_rate", safe_ratio("orders", "sessions"))


def _quarterly(facts: DataFrame, *aggs: Column) -> DataFrame:
    return (
        facts.groupBy(calendar_year().alias("yr"), calendar_quarter().alias("qtr"))
        .agg(*aggs)
        .orderBy("yr", "qtr")
    )


_SESSION_COLUMNS = ("website_session_id", "created_at", "utm_source", "utm_campaign", "http_referer", "device_type")


def _all_facts(sessions: DataFrame, orders: DataFrame | None) -> DataFrame:
    return with_orders(sessions, orders, _SESSION_COLUMNS)


def quarterly_volume(sessions: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Sessions and orders per calendar quarter over the whole history, incomplete last quarter included."""
    return _quarterly(
        _all_facts(sessions, orders),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n_orders").cast("bigint").alias("orders"),
    )


def quarterly_efficiency(sessions: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Quarterly conversion, revenue per order and revenue per session (revenue NULL without orders)."""
    totals = _quarterly(
        _all_facts(sessions, orders),
        F.count(F.lit(1)).alias("s"),
        F.sum("n_orders").alias("o"),
        F.sum("revenue").alias("r"),
    )
    return totals.select(
        "yr",
        "qtr",
        safe_ratio("o", "s").alias("session_to_order_conv_rate"),
        safe_ratio("r", "o").alias("revenue_per_order"),
        safe_ratio("r", "s").alias("revenue_per_session"),
    )


def quarterly_channel_orders(sessions: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Orders per quarter from each of the five channels; channels are independent tests."""
    tests = channel_tests(FIVE_CHANNELS)
    return _quarterly(
        _all_facts(sessions, orders), *[count_orders(test, f"{name}_orders") for name, test in tests.items()]
    )


def quarterly_channel_conversion(sessions: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Quarterly conversion per channel; NULL for a channel without sessions that quarter."""
    tests = channel_tests(FIVE_CHANNELS)
    return _quarterly(
        _all_facts(sessions, orders),
        *[
            safe_ratio(
                F.sum(F.when(test, F.col("n_orders")).otherwise(F.lit(0))), F.count_if(test)
            ).alias(f"{name}_conv_rt")
            for name, test in tests.items()
        ],
    )


def _long_form(wide: DataFrame, keys: Sequence[str], measures: Sequence[str], channels: Sequence[str]) -> DataFrame:
    """Turn ``<channel>_<measure>`` columns into one row per channel, dropping channels without sessions."""
    rows = F.array(
        *[
            F.struct(F.lit(ch).alias("channel"), *[F.col(f"{ch}_{m}").alias(m) for m in measures])
            for ch in channels
        ]
    )
    return wide.select(*keys, F.inline(rows)).where(F.col("sessions") > 0)


def monthly_channel_conversion(sessions: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Monthly sessions, orders and conversion per five-channel test, one row per month and channel.

    The month is aggregated wide first (a few conditional sums per month) and
    only the tiny result is turned into rows.
    """
    tests = channel_tests(FIVE_CHANNELS)
    cells: list[Column] = []
    for name, test in tests.items():
        cells += [count_sessions(test, f"{name}_sessions"), count_orders(test, f"{name}_orders")]
    wide = _monthly(_all_facts(sessions, orders), *cells)
    return (
        _long_form(wide, ["yr", "mo"], ["sessions", "orders"], list(tests))
        .withColumn("conv_rate", safe_ratio("orders", "sessions"))
        .orderBy("yr", "mo", "channel")
    )


def channel_device_conversion(sessions: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Conversion and revenue per session for every (channel, device) over the whole history."""
    tests = channel_tests(FIVE_CHANNELS)
    cells: list[Column] = []
    for name, test in tests.items():
        cells += [
            count_sessions(test, f"{name}_sessions"),
            count_orders(test, f"{name}_orders"),
            F.sum(F.when(test, F.col("revenue"))).alias(f"{name}_revenue"),
        ]
    wide = _all_facts(sessions, orders).groupBy("device_type").agg(*cells)
    return (
        _long_form(wide, ["device_type"], ["sessions", "orders", "revenue"], list(tests))
        .select(
            "channel",
            "device_type",
            "sessions",
            "orders",
            safe_ratio("orders", "sessions").alias("conv_rate"),
            safe_ratio("revenue", "sessions").alias("revenue_per_session"),
        )
        .orderBy("channel", "device_type")
    )


_GRAINS = {"week": sunday_week, "month": calendar_month, "quarter": calendar_quarter}


def period_session_report(sessions: DataFrame, orders: DataFrame | None, *, grain: str = "quarter") -> DataFrame:
    """Sessions, orders, revenue and their ratios per (year, period, device) for a week, month or quarter grain."""
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}, not {grain!r}")
    totals = (
        _all_facts(sessions, orders)
        .groupBy(calendar_year().alias("yr"), _GRAINS[grain]().alias("period"), "device_type")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("n_orders").cast("bigint").alias("orders"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
    )
    return totals.select(
        "yr",
        "period",
        "device_type",
        "sessions",
        "orders",
        "revenue",
        safe_ratio("orders", "sessions").alias("conv_rate"),
        safe_ratio("revenue", "orders").alias("revenue_per_order"),
        safe_ratio("revenue", "sessions").alias("revenue_per_session"),
    ).orderBy("yr", "period", "device_type")


def approx_monthly_visitors(sessions: DataFrame, *, lg_config_k: int = 14) -> DataFrame:
    """Exact sessions and estimated distinct visitors per (year, month, device).

    The estimate is an HLL sketch (``hll_sketch_agg``) merged across
    partitions, so the distinct-visitor count never needs a shuffle of visitor
    ids. With ``lg_config_k`` 14 the relative standard error is about 0.8%.
    A task's partial sketch stays sparse (small) while it has seen few
    visitors of a group, so the shuffle carries little more than the ids
    seen; a dense fixed-size buffer per group and task would not.
    """
    return (
        sessions.groupBy(calendar_year().alias("yr"), calendar_month().alias("mo"), "device_type")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("visitors"),
        )
        .orderBy("yr", "mo", "device_type")
    )


def repeat_visitor_conversion(sessions: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Monthly sessions, orders, conversion and revenue per session for new versus repeat visitors.

    ``is_repeat_session`` is 1 when the visitor was seen before. Orders fall
    in their session's month; revenue is NULL in a group without orders.
    """
    totals = (
        with_orders(sessions, orders, ["website_session_id", "created_at", "is_repeat_session"])
        .groupBy(calendar_year().alias("yr"), calendar_month().alias("mo"), "is_repeat_session")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("n_orders").cast("bigint").alias("orders"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
    )
    return totals.select(
        "yr",
        "mo",
        "is_repeat_session",
        "sessions",
        "orders",
        safe_ratio("orders", "sessions").alias("conv_rate"),
        "revenue",
        safe_ratio("revenue", "sessions").alias("revenue_per_session"),
    ).orderBy("yr", "mo", "is_repeat_session")


def repeat_visit_gap(sessions: DataFrame) -> DataFrame:
    """Visitors by the channel of their first and second session, with the days between the two.

    A visitor's first session is their lowest session id and the second the
    next one; ``second_channel`` is NULL for visitors who never came back (and
    their day columns are NULL). Days are calendar days between the sessions'
    dates. Channels are :func:`channel_label`.

    Both sessions come from per-visitor aggregations (``min`` and ``min_by``),
    which Spark reduces map-side before shuffling, and the second one from the
    visitor's sessions after the first, found with an inner join on the
    visitor. That join is by the visitor wrapped in a struct, so that neither
    the aggregation before it nor the one after it shares its partitioning:
    adaptive execution splits a join for a visitor owning a large share of the
    sessions only where exchanges surround it.
    """
    tagged = sessions.select(SID, "user_id", F.to_date(CREATED).alias("day"), channel_label().alias("channel"))
    visit = F.struct("day", "channel")
    first = tagged.groupBy("user_id").agg(F.min(SID).alias("first_id"), F.min_by(visit, SID).alias("first"))
    visitor = F.struct("user_id").alias("visitor")
    starts = first.select(visitor, "first_id")
    later = tagged.select("*", visitor).join(starts, "visitor").where(F.col(SID) > F.col("first_id"))
    second = later.groupBy("user_id").agg(F.min_by(visit, SID).alias("second"))
    gaps = first.join(second, "user_id", "left").select(
        F.col("first.channel").alias("first_channel"),
        F.col("second.channel").alias("second_channel"),
        F.datediff("second.day", "first.day").alias("days"),
    )
    return (
        gaps.groupBy("first_channel", "second_channel")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.avg("days").alias("avg_days_to_return"),
            F.min("days").alias("min_days_to_return"),
            F.max("days").alias("max_days_to_return"),
        )
        .orderBy("first_channel", "second_channel")
    )


def first_order_lag(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visitors by the channel of their first session: how many ever order, and how many days it takes.

    A visitor's first session is their lowest session id and their first
    order their lowest order id. Days are calendar days from the first
    session's date to the first order's date; they are NULL for visitors who
    never ordered, so the day columns describe buyers only. Visitors known
    only from orders are left out. Both sides are per-visitor aggregations,
    reduced map-side before their shuffle, joined one row to one row.
    """
    first_visit = sessions.groupBy("user_id").agg(
        F.min_by(F.struct(F.to_date(CREATED).alias("day"), channel_label().alias("channel")), SID).alias("first")
    )
    first_order = orders.groupBy("user_id").agg(F.min_by(F.to_date(CREATED), "order_id").alias("order_day"))
    lags = first_visit.join(first_order, "user_id", "left").select(
        F.col("first.channel").alias("first_channel"),
        F.col("order_day").isNotNull().alias("bought"),
        F.datediff("order_day", "first.day").alias("days"),
    )
    return (
        lags.groupBy("first_channel")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count_if("bought").alias("buyers"),
            F.avg("days").alias("avg_days_to_first_order"),
            F.min("days").alias("min_days_to_first_order"),
            F.max("days").alias("max_days_to_first_order"),
        )
        .select(
            "first_channel",
            "visitors",
            "buyers",
            safe_ratio("buyers", "visitors").alias("buyer_rate"),
            "avg_days_to_first_order",
            "min_days_to_first_order",
            "max_days_to_first_order",
        )
        .orderBy("first_channel")
    )
