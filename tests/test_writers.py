"""Writers replace results on a rerun, never append, and never touch earlier run folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import facts, studies
from shoplens.sources import ORDERS, ShopTables
from shoplens.sources.clean import REJECTED, check_rows, load_clickstream_tables
from shoplens.sources.sinks import ResultStore


def _rows(df):
    return {r["result_name"]: r["rows"] for r in df.collect()}


def test_study_rerun_replaces_its_tables(spark, data_dir, scratch):
    tables = ShopTables.read(spark, f"{data_dir}/sf0.001")
    root = os.path.join(scratch, "rerun-results")
    first = _rows(studies.run_study(studies.traffic_source_results, tables, ResultStore(spark, root, database="rerun")))
    second = _rows(studies.run_study(studies.traffic_source_results, tables, ResultStore(spark, root, database="rerun")))
    assert first == second
    assert set(first) == set(studies.RESULT_NAMES["traffic_source_study"])
    for name, rows in second.items():
        assert spark.table(f"rerun.{name}").count() == rows
        runs = [d for d in os.listdir(os.path.join(root, name)) if d.startswith("run=")]
        assert len(runs) == 2


def test_loader_quarantines_bad_rows_and_keeps_orphans(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    store = ResultStore(spark, os.path.join(scratch, "clean"), database="clean_check")
    report = {r["table_name"]: r for r in load_clickstream_tables(spark, root, store).collect()}
    for r in report.values():
        assert r["rows_written"] == r["rows_read"] - r["rejected_rows"] - r["duplicate_rows"]
    views = spark.table("clean_check.website_pageviews")
    assert views.count() == views.select("website_pageview_id").distinct().count()
    sessions = spark.table("clean_check.website_sessions").select("website_session_id")
    orphans = views.join(sessions, "website_session_id", "left_anti").count()
    assert orphans == report["website_pageviews"]["orphan_rows"] > 0


def test_session_facts_has_one_row_per_session(spark, data_dir):
    t = ShopTables.read(spark, f"{data_dir}/odd")
    table = facts.session_facts(t.sessions, t.pageviews, t.orders)
    assert table.count() == t.sessions.count()
    no_views = table.where(F.col("first_pageview_id").isNull())
    assert no_views.where((F.col("pageviews") != 0) | (F.col("distinct_urls") != 0)).count() == 0


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_derived_from_written_tables_equal_the_standalone_reports(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    tables = ShopTables.read(spark, source)
    store = ResultStore(spark, os.path.join(scratch, "derived-results"), database="derived")
    studies.run_study(studies.monthly_growth_results, tables, store)
    for name in ("landing_conversion_test", "incremental_orders", "funnel_rates_by_segment", "billing_test_value"):
        standalone = getattr(jobs, name)(spark, source)
        written = spark.table(f"derived.{name}")
        assert written.columns == standalone.columns, name
        assert _sorted_rows(written) == _sorted_rows(standalone), name


def test_page_study_lists_every_result(spark, data_dir):
    manifest = _rows(jobs.page_funnel_study(spark, f"{data_dir}/sf0.001"))
    assert set(manifest) == set(studies.RESULT_NAMES["page_funnel_study"])
    assert manifest["bounce_rate"] == manifest["funnel_clickthrough"] == 1


def test_values_that_a_cast_would_change_are_rejected(spark):
    """Item counts arrive as floating-point numbers and prices as text."""
    given = [(1.0, "5"), (1.0, "5.10"), (1.7, "5.10"), (1.0, "5.105"), (1.0, "five"), (1e12, "5")]
    raw = spark.createDataFrame([(i, count, price) for i, (count, price) in enumerate(given)], "order_id long, items_purchased double, price_usd string")
    rest = {"created_at": F.lit("2013-01-05").cast("timestamp_ntz"), "cogs_usd": F.lit("1.00").cast("decimal(12,2)")}
    ids = {name: F.lit(1).cast("long") for name in ("website_session_id", "user_id")}
    checked = check_rows(raw.withColumns(rest | ids | {"primary_product_id": F.lit(1)}), ORDERS)
    assert [row[REJECTED] for row in checked.orderBy("order_id").collect()] == [False, False, True, True, True, True]
