"""How many visitors saw one page but not another, estimated from stored summaries.

``daily_page_visitors`` reads the views once and keeps a theta sketch of the
visitors per day and page. Sketches can be united over any days and subtracted
from each other, so ``page_audiences`` never goes back to the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SID = "website_session_id"
PRECISION = 17


def daily_page_visitors(sessions: DataFrame, pageviews: DataFrame, *, precision: int = PRECISION) -> DataFrame:
    """``day, page, visitors``: a sketch of the visitors who saw the page (a URL without its query string) that day.

    Sketches keep up to ``2 ** precision`` visitors and are exact until then.
    A session's repeated views of a page are dropped before it meets its visitor.
    """
    seen = pageviews.select(SID, F.to_date("created_at").alias("day"), F.substring_index("pageview_url", "?", 1).alias("page"))
    visits = seen.distinct().join(sessions.select(SID, "user_id"), SID)
    return visits.groupBy("day", "page").agg(F.theta_sketch_agg("user_id", precision).alias("visitors"))


def page_audiences(
    summaries: DataFrame, *, first: str | None = None, last: str | None = None, precision: int = PRECISION
) -> DataFrame:
    """Per ordered pair of pages: visitors of ``page``, and those of them who did not see ``other_page``.

    ``first`` and ``last`` are days, both included; without them all days
    count. Figures are exact while each page has at most ``2 ** precision``
    visitors in those days. Beyond that ``visitors`` is off by well under 1%,
    but ``without_other`` by more the larger the other page's audience is
    beside that of ``page``; raise the precision to compare such pages.
    """
    days = summaries
    if first is not None:
        days = days.where(F.col("day") >= F.lit(first).cast("date"))
    if last is not None:
        days = days.where(F.col("day") <= F.lit(last).cast("date"))
    pages = days.groupBy("page").agg(F.theta_union_agg("visitors", precision).alias("seen"))
    others = pages.select(F.col("page").alias("other_page"), F.col("seen").alias("other"))
    # Every pair of pages is a row of the result: pages meet the names of all others, then fetch their sketches by name.
    names = days.agg(F.collect_set("page")).scalar()
    pairs = pages.withColumn("other_page", F.explode(names)).where(F.col("page") != F.col("other_page"))
    return pairs.join(others, "other_page").select(
        "page",
        "other_page",
        F.theta_sketch_estimate("seen").cast("double").alias("visitors"),
        F.theta_sketch_estimate(F.theta_difference("seen", "other")).cast("double").alias("without_other"),
    )
