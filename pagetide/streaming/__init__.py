"""Structured Streaming jobs over landing folders of hourly dump files."""

from pagetide.streaming.jobs import (
    stream_dump_rows,
    stream_hourly_project_views,
    stream_outlier_alerts,
    stream_top_pages_hourly,
)
from pagetide.streaming.landing import arrival_stream, landing_stream
from pagetide.streaming.overdue import stream_overdue_hours

__all__ = [
    "arrival_stream",
    "landing_stream",
    "stream_dump_rows",
    "stream_hourly_project_views",
    "stream_outlier_alerts",
    "stream_overdue_hours",
    "stream_top_pages_hourly",
]
