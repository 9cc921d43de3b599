"""Relational building blocks at session grain, reused across analyses."""

from shoplens.operators.journeys import (
    distinct_views,
    landings,
    session_rollup,
    session_step_flags,
    step_flag,
    of_sessions,
    roll_up_cohort,
)
from shoplens.operators.lift import first_view_id, lift_report, lift_with_interval
from shoplens.operators.sessions import (
    count_orders,
    count_sessions,
    left_join_skew_safe,
    orders_per_session,
    session_orders,
    with_orders,
)
from shoplens.operators.slices import slice_of

__all__ = [
    "count_orders",
    "count_sessions",
    "distinct_views",
    "first_view_id",
    "landings",
    "left_join_skew_safe",
    "lift_report",
    "lift_with_interval",
    "orders_per_session",
    "session_orders",
    "session_rollup",
    "session_step_flags",
    "slice_of",
    "step_flag",
    "of_sessions",
    "roll_up_cohort",
    "with_orders",
]
