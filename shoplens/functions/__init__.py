"""Column expressions shared by the jobs."""

from shoplens.functions.columns import (
    blend_score,
    event_weight,
    in_window,
    is_type,
    purchase_amount,
    revenue_sum,
    safe_ratio,
    window_cutoff,
)

__all__ = [
    "blend_score",
    "event_weight",
    "in_window",
    "is_type",
    "purchase_amount",
    "revenue_sum",
    "safe_ratio",
    "window_cutoff",
]
