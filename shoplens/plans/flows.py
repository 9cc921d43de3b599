"""What visitors do after what: the next page, and the checkout steps in their order.

Order means ``website_pageview_id``, not time (but for ``inactivity_visits``). A session's views are ordered
within slices of the id range (``operators.slices``), and a session with very
many views spreads over all slices, so that no task has to sort it whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import PRODUCT_PAGES, calendar_month, calendar_year, safe_ratio, url_in
from shoplens.operators import slice_of

SID = "website_session_id"
VID = "website_pageview_id"
URL = "pageview_url"

ORDERED_STEPS = (
    ("products", ("/products",)),
    ("detail", PRODUCT_PAGES),
    ("cart", ("/cart",)),
    ("shipping", ("/shipping",)),
    ("billing", ("/billing", "/billing-2")),
    ("thankyou", ("/thank-you-for-your-order",)),
)


def page_flow(pageviews: DataFrame) -> DataFrame:
    """How often each page is followed by each other page in a session; NULL where the session ends there.

    A page is its URL without the query string. Repeated rows of a view follow
    each other with the same id and count once.
    """
    views = pageviews.select(SID, VID, F.substring_index(URL, "?", 1).alias("page"), slice_of(pageviews, VID).alias("slice"))
    in_slice = Window.partitionBy(SID, "slice").orderBy(VID)
    steps = views.select(
        SID,
        "slice",
        VID,
        "page",
        F.lead("page").over(in_slice).alias("next_page"),
        F.lead(VID).over(in_slice).alias("next_id"),
        F.first("page").over(in_slice).alias("first_page"),
    )
    within = steps.where(F.col("next_id") > F.col(VID)).groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("views"))
    # The last view of a slice is followed by the first one of the session's next slice, if there is one.
    next_slice = Window.partitionBy(SID).orderBy("slice")
    last = steps.where(F.col("next_id").isNull())
    across = last.select("page", F.lead("first_page").over(next_slice).alias("next_page"), F.lit(1).cast("bigint").alias("views"))
    counts = within.unionByName(across).groupBy("page", "next_page").agg(F.sum("views").alias("views"))
    of_page = F.sum("views").over(Window.partitionBy("page"))
    return counts.withColumn("share", safe_ratio("views", of_page)).orderBy("page", "next_page")


def inactivity_visits(pageviews: DataFrame, *, minutes: int = 30) -> DataFrame:
    """Sessions cut into visits wherever more than ``minutes`` passed without a view.

    Here time decides, since a view may be recorded late. Views of a session
    within the same ``minutes`` on the clock are never cut apart, so they are
    first made one row. Only these rows are then ordered by session: a
    crawler's are bounded by the time it was seen, not by its number of views.
    Repeated rows of a view follow each other and count once.
    """
    pause = F.make_dt_interval(mins=F.lit(minutes))
    at = F.col("created_at")
    minute = F.datediff(at, F.lit("1970-01-01")).cast("long") * 1440 + F.hour(at) * 60 + F.minute(at)
    span = (F.floor(minute / minutes) if minutes > 0 else at).alias("span")
    # Every step up to the groups shares this one order, so the views are sorted once.
    in_span = Window.partitionBy(SID, "span").orderBy("created_at", VID)
    views = pageviews.select(SID, span, "created_at", VID, URL)
    steps = views.withColumn("is_new", F.coalesce(F.lag(VID).over(in_span) != F.col(VID), F.lit(True)))
    view = F.struct("created_at", VID, URL)
    parts = steps.groupBy(SID, "span").agg(F.min(view).alias("first"), F.max(view).alias("last"), F.count_if("is_new").alias("pageviews"))

    in_session = Window.partitionBy(SID).orderBy("span")
    after_pause = F.col("first.created_at") > F.lag("last.created_at").over(in_session) + pause
    numbered = parts.withColumn("begins", F.coalesce(after_pause, F.lit(True)).cast("int"))
    visits = numbered.withColumn("visit_no", F.sum("begins").over(in_session)).groupBy(SID, "visit_no")
    whole = visits.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("pageviews").alias("pageviews"))
    return whole.select(
        SID,
        "visit_no",
        F.col("first.created_at").alias("started_at"),
        F.col("last.created_at").alias("ended_at"),
        F.col(f"first.{URL}").alias("landing_page"),
        F.col(f"last.{URL}").alias("exit_page"),
        "pageviews",
    )


def _reached_in_slices(pageviews: DataFrame, steps: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Per session and slice, how far a visitor gets who enters it with 0, 1, 2, ... steps done.

    Columns: ``website_session_id, slice, reached``, an array with one number for each start.
    """
    number = F.coalesce(*[F.when(url_in(URL, urls), F.lit(k)) for k, (_, urls) in enumerate(steps, 1)])
    views = pageviews.select(SID, VID, number.alias("step"), slice_of(pageviews, VID).alias("slice")).where("step IS NOT NULL")
    whole = Window.partitionBy(SID, "slice")
    starts = range(len(steps))
    # at_<start>: the id of the view that completed the latest step, for each start; reached_<start>: that step.
    state = views.select("*", *[F.lit(-1).cast("bigint").alias(f"at_{s}") for s in starts], *[F.lit(s).alias(f"reached_{s}") for s in starts])
    for step in range(1, len(steps) + 1):
        going = [s for s in starts if s < step]
        found = {
            s: F.min(F.when((F.col("step") == step) & (F.col(f"reached_{s}") == step - 1) & (F.col(VID) > F.col(f"at_{s}")), F.col(VID))).over(whole)
            for s in going
        }
        state = state.withColumns({f"found_{s}": column for s, column in found.items()})
        state = state.withColumns(
            {f"reached_{s}": F.when(F.col(f"found_{s}").isNotNull(), F.lit(step)).otherwise(F.col(f"reached_{s}")) for s in going}
            | {f"at_{s}": F.coalesce(f"found_{s}", f"at_{s}") for s in going}
        )
    best = [F.max(f"reached_{s}").alias(f"reached_{s}") for s in starts]
    per_slice = state.groupBy(SID, "slice").agg(*best)
    return per_slice.select(SID, "slice", F.array(*[f"reached_{s}" for s in starts], F.lit(len(steps))).alias("reached"))


def ordered_funnel(pageviews: DataFrame, *, steps: Sequence[tuple[str, Sequence[str]]] = ORDERED_STEPS) -> DataFrame:
    """Monthly sessions that reached each step after all earlier ones, with other views allowed in between.

    Step 0 is the landing, which every session reaches; its month is that of the session's lowest view id.
    """
    slices = _reached_in_slices(pageviews, steps).groupBy(SID).agg(F.array_sort(F.collect_list(F.struct("slice", "reached"))).alias("slices"))

    def through(done: Column, part: Column) -> Column:
        return F.element_at(part["reached"], done + 1)

    reached = slices.select(SID, F.aggregate("slices", F.lit(0), through).alias("reached"))
    landed = pageviews.groupBy(SID).agg(F.min_by("created_at", VID).alias("landed_at"))
    months = landed.join(reached, SID, "left").groupBy(calendar_year("landed_at").alias("yr"), calendar_month("landed_at").alias("mo"))
    names = ["landing", *(name for name, _ in steps)]
    counts = months.agg(
        F.array(*[F.count_if(F.coalesce("reached", F.lit(0)) >= k) for k in range(len(names))]).alias("sessions")
    )
    rows = counts.select("yr", "mo", F.posexplode("sessions").alias("step_no", "sessions"), F.col("sessions").alias("all"))
    before = F.when(F.col("step_no") > 0, F.get("all", F.col("step_no") - 1))
    return rows.select(
        "yr",
        "mo",
        "step_no",
        F.get(F.array(*map(F.lit, names)), F.col("step_no")).alias("step"),
        "sessions",
        safe_ratio("sessions", before).alias("click_rate"),
    ).orderBy("yr", "mo", "step_no")
