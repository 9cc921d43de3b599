"""Physical plans stay JVM-side and pair-free; approximate counts stay within 5%; reports are sorted."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import pages, traffic
from shoplens.sources import ShopTables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_QUERIES = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and name
    not in {
        "load_clickstream_tables",
        "build_session_facts",
        "traffic_source_study",
        "page_funnel_study",
        "monthly_growth_review",
        "quarterly_growth_review",
        "ShopTables",
        "ResultStore",
        "shared_root",
        "load_tables",
    }
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
]

# Session-grain reports: orders are reduced per session first, so no count(distinct) expands rows.
NO_EXPAND = [
    "session_conversion",
    "conversion_by_device",
    "weekly_sessions",
    "weekly_sessions_by_device",
    "monthly_source_conversion",
    "monthly_campaign_split",
    "monthly_device_split",
    "monthly_channel_sessions",
    "monthly_conversion",
    "quarterly_volume",
    "quarterly_efficiency",
    "quarterly_channel_orders",
    "quarterly_channel_conversion",
    "funnel_clickthrough",
    "funnel_counts_by_segment",
    "funnel_rates_by_segment",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_or_cartesian_operators(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} plans {banned}"


@pytest.mark.parametrize("name", NO_EXPAND)
def test_session_grain_reports_do_not_expand(spark, data_dir, name):
    assert "Expand" not in plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_date_bound_reaches_the_parquet_scan(spark, data_dir):
    text = plan_text(jobs.top_traffic_sources(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(created_at), LessThan(created_at," in text
    assert "ReadSchema: struct<created_at:timestamp_ntz,utm_source:string,utm_campaign:string,http_referer:string>" in text


def test_visitor_estimates_within_five_percent(spark, data_dir):
    t = ShopTables.read(spark, f"{data_dir}/sf0.01")
    est = traffic.approx_monthly_visitors(t.sessions)
    exact = t.sessions.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo"), "device_type").agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    joined = est.join(exact, ["yr", "mo", "device_type"], "full")
    assert joined.count() == est.count() == exact.count()
    bad = joined.where((F.abs(F.col("visitors") - F.col("exact")) > 0.05 * F.col("exact")) | (F.col("sessions") != F.col("n")))
    assert bad.count() == 0


def test_page_session_estimates_within_five_percent(spark, data_dir):
    t = ShopTables.read(spark, f"{data_dir}/sf0.01")
    est = pages.approx_page_sessions_monthly(t.pageviews)
    exact = t.pageviews.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo"), "pageview_url").agg(
        F.count_distinct("website_session_id").alias("exact"), F.count_distinct("website_pageview_id").alias("views")
    )
    joined = est.join(exact, ["yr", "mo", "pageview_url"], "full")
    assert joined.count() == est.count() == exact.count()
    bad = joined.where((F.abs(F.col("sessions") - F.col("exact")) > 0.05 * F.col("exact")) | (F.col("pageviews") != F.col("views")))
    assert bad.count() == 0


def test_ranked_reports_are_sorted(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    counts = [r[-1] for r in jobs.top_traffic_sources(spark, root).collect()]
    assert counts == sorted(counts, reverse=True)
    views = [r[1] for r in jobs.top_pages(spark, root).collect()]
    assert views == sorted(views, reverse=True)
    quarters = [(r[0], r[1]) for r in jobs.quarterly_volume(spark, root).collect()]
    assert quarters == sorted(quarters)


def test_period_totals_add_up(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    quarterly = jobs.quarterly_volume(spark, root).agg(F.sum("sessions"), F.sum("orders")).first()
    report = jobs.period_session_report(spark, root).agg(F.sum("sessions"), F.sum("orders")).first()
    assert tuple(quarterly) == tuple(report)


def test_results_survive_repartitioning(spark, data_dir):
    t = ShopTables.read(spark, f"{data_dir}/sf0.01")
    shuffled = t.pageviews.repartition(13)
    a = sorted(tuple(r) for r in pages.monthly_landing_bounce(t.pageviews).collect())
    b = sorted(tuple(r) for r in pages.monthly_landing_bounce(shuffled).collect())
    assert a == b


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = sorted(tuple(r) for r in jobs.weekly_sessions_by_device(spark, root).collect())
    quarters = sorted(tuple(r) for r in jobs.quarterly_efficiency(spark, root).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert sorted(tuple(r) for r in jobs.weekly_sessions_by_device(spark, root).collect()) == before
        assert sorted(tuple(r) for r in jobs.quarterly_efficiency(spark, root).collect()) == quarters
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
