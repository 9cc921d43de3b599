"""Session operators give exactly the rows of their plain definitions, on small random tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplens.operators import distinct_views, left_join_skew_safe

LEFT = StructType([StructField("k", LongType()), StructField("a", StringType())])
RIGHT = StructType([StructField("k", LongType()), StructField("b", LongType())])

# Few distinct keys (NULL among them) so that keys repeat on both sides.
keys = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
left_rows = st.lists(st.tuples(keys, st.sampled_from(["x", "y", None])), max_size=12)
right_rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(min_value=0, max_value=9))), max_size=12)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=left_rows, right=right_rows)
def test_skew_safe_left_join_keeps_the_rows_of_a_left_join(spark, left, right):
    l_df = spark.createDataFrame(left, LEFT)
    r_df = spark.createDataFrame(right, RIGHT)
    got = left_join_skew_safe(l_df, r_df, "k")
    assert got.columns == ["k", "a", "b"]
    assert _bag(got) == _bag(l_df.join(r_df, "k", "left"))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    views=st.lists(
        st.tuples(st.integers(min_value=1, max_value=6), st.integers(min_value=1, max_value=3)), max_size=15
    ),
    copies=st.lists(st.integers(min_value=0, max_value=14), max_size=6),
)
def test_distinct_views_keeps_one_row_per_view(spark, views, copies):
    # One row per view id (its session and URL follow from the id), then exact copies of some rows.
    by_id = {vid: (vid, sid, f"/page-{sid}") for vid, sid in views}
    rows = list(by_id.values())
    rows += [rows[i % len(rows)] for i in copies] if rows else []
    schema = "website_pageview_id long, website_session_id long, pageview_url string"
    got = distinct_views(spark.createDataFrame(rows, schema))
    assert sorted(tuple(r) for r in got.collect()) == sorted(by_id.values())
