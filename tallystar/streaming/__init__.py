"""Structured Streaming jobs that incrementally update stored tables."""

from tallystar.streaming.jobs import (
    stream_daily_revenue,
    stream_fact_load,
    stream_late_shipment_alerts,
    stream_order_intake,
    stream_order_line_match,
    stream_order_state,
    stream_top_customers,
)

__all__ = [
    "stream_fact_load",
    "stream_daily_revenue",
    "stream_top_customers",
    "stream_order_line_match",
    "stream_order_state",
    "stream_late_shipment_alerts",
    "stream_order_intake",
]
