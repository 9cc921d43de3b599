"""Reports that follow visitors over several sessions: credit for orders, and the value of cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import safe_ratio, touch_channel
from shoplens.operators import slice_of, with_orders
from shoplens.plans.products import refunds_per_item

SID = "website_session_id"
MONEY_SUM = "decimal(22,2)"


def _touches(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, price_usd, channel, touches, first_id, last_id``: one row per order and channel of its visitor.

    ``touches`` counts the visitor's sessions of the channel up to the order's, and the ids are the first
    and last of these. Orders and sessions are merged into one stream per visitor and channel and counted
    as they come. Orders never meet sessions one by one, and a visitor with very many sessions is counted
    in slices of the id range, which are then added up.
    """
    visits = sessions.select("user_id", SID, touch_channel().alias("channel"))
    channels = visits.groupBy("user_id", "channel").agg(F.first(F.lit(0)).alias("is_visit"))
    buys = orders.select("user_id", SID, "order_id", "price_usd").join(channels, "user_id", "left")
    events = visits.withColumn("is_visit", F.lit(1)).unionByName(
        buys.withColumn("is_visit", F.lit(0)), allowMissingColumns=True
    )
    events = events.withColumn("slice", slice_of(sessions, SID)).withColumn("visit_id", F.when(F.col("is_visit") == 1, F.col(SID)))

    key = ["user_id", "channel", "slice"]
    # A visit and an order of the same session: the visit comes first.
    so_far = Window.partitionBy(*key).orderBy(SID, F.desc("is_visit")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_slice = events.select(
        *key,
        "order_id",
        "price_usd",
        F.count("visit_id").over(so_far).alias("touches"),
        F.min("visit_id").over(so_far).alias("first_id"),
        F.max("visit_id").over(so_far).alias("last_id"),
    ).where(F.col("order_id").isNotNull())
    earlier = Window.partitionBy("user_id", "channel").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        events.groupBy(*key)
        .agg(F.count("visit_id").alias("n"), F.min("visit_id").alias("low"), F.max("visit_id").alias("high"))
        .select(
            *key,
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("touches_before"),
            F.min("low").over(earlier).alias("first_before"),
            F.max("high").over(earlier).alias("last_before"),
        )
    )
    same = [in_slice[c].eqNullSafe(before[c]) for c in key]
    return in_slice.join(before, same, "left").select(
        "order_id",
        "price_usd",
        in_slice["channel"],
        (F.col("touches") + F.coalesce("touches_before", F.lit(0))).alias("touches"),
        F.coalesce("first_before", "first_id").alias("first_id"),
        F.coalesce("last_id", "last_before").alias("last_id"),
    )


def order_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue credited to channels by first touch, last touch and equal shares.

    An order's touches are its visitor's sessions up to the one that ordered. Orders without any go to
    channel NULL, so every column adds up to all orders or all revenue.
    """
    per_order = _touches(sessions, orders).groupBy("order_id", "price_usd").agg(
        F.sum("touches").alias("all_touches"),
        F.min_by("channel", "first_id").alias("first_channel"),
        F.max_by("channel", "last_id").alias("last_channel"),
        F.collect_list(F.when(F.col("touches") > 0, F.struct("channel", "touches"))).alias("channels"),
    )
    credits = per_order.select("*", F.explode_outer("channels").alias("touch")).select(
        F.col("touch.channel").alias("channel"),
        F.col("touch.channel").eqNullSafe(F.col("first_channel")).alias("is_first"),
        F.col("touch.channel").eqNullSafe(F.col("last_channel")).alias("is_last"),
        F.coalesce(safe_ratio("touch.touches", "all_touches"), F.lit(1.0)).alias("share"),
        "price_usd",
    )

    def revenue(where: str):
        return F.sum(F.when(F.col(where), F.col("price_usd")).otherwise(F.lit(0))).cast(MONEY_SUM)

    return credits.groupBy("channel").agg(
        F.count_if("is_first").alias("first_touch_orders"),
        F.count_if("is_last").alias("last_touch_orders"),
        F.sum("share").alias("linear_orders"),
        revenue("is_first").alias("first_touch_revenue"),
        revenue("is_last").alias("last_touch_revenue"),
        F.sum(F.col("share") * F.col("price_usd").cast("double")).alias("linear_revenue"),
    ).orderBy("channel")


def visitor_cohort_value(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visitors by the month of their first session: who comes back, what they order, revenue per visitor so far.

    Sessions are first reduced to one row per visitor and month, so a visitor has as many rows as active months.
    """
    month_no = F.year("created_at") * 12 + F.month("created_at") - 1
    active = with_orders(sessions, orders, (SID, "user_id", "created_at")).groupBy("user_id", month_no.alias("month_no"))
    monthly = active.agg(F.sum("n_orders").alias("orders"), F.sum("revenue").alias("revenue"))
    cohort = F.min("month_no").over(Window.partitionBy("user_id"))
    counts = (
        monthly.withColumn("cohort", cohort)
        .groupBy("cohort", (F.col("month_no") - F.col("cohort")).cast("int").alias("months_since"))
        .agg(
            F.count(F.lit(1)).alias("active_visitors"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
    )
    so_far = Window.partitionBy("cohort").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Every visitor is active in the first month of their cohort.
    visitors = F.first("active_visitors").over(so_far)
    return counts.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_yr"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_mo"),
        "months_since",
        visitors.alias("cohort_visitors"),
        "active_visitors",
        safe_ratio("active_visitors", visitors).alias("retention_rate"),
        "orders",
        "revenue",
        safe_ratio(F.sum("revenue").over(so_far), visitors).alias("revenue_per_visitor_to_date"),
    ).orderBy("cohort_yr", "cohort_mo", "months_since")


def visitor_facts(sessions: DataFrame, orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per visitor known from sessions or orders: visits, first channel, orders and revenue net of refunds.

    Refunds are summed per item, then per order, before they meet the orders,
    and both sides are reduced to a row per visitor before they are joined.
    """
    visits = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("created_at").alias("first_session_at"),
        F.max("created_at").alias("last_session_at"),
        F.min_by(touch_channel(), SID).alias("first_channel"),
    )
    of_items = items.select("order_item_id", "order_id").distinct().join(refunds_per_item(refunds), "order_item_id")
    of_orders = of_items.groupBy("order_id").agg(F.sum("refund").alias("refund"))
    bought = (
        orders.join(of_orders, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            F.sum("price_usd").alias("revenue"),
            F.sum("refund").alias("refunded"),
        )
    )
    facts = visits.join(bought, "user_id", "full").fillna(0, ["sessions", "orders", "revenue", "refunded"])
    return facts.select(
        "user_id",
        "sessions",
        "first_session_at",
        "last_session_at",
        "first_channel",
        "orders",
        "first_order_at",
        "last_order_at",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        F.col("refunded").cast(MONEY_SUM).alias("refunded"),
        (F.col("revenue") - F.col("refunded")).cast(MONEY_SUM).alias("net_revenue"),
    )
