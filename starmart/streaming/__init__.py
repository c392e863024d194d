"""Structured Streaming jobs that incrementally update stored tables from the source feeds."""

from starmart.streaming.births import stream_birth_totals, stream_births_with_pay
from starmart.streaming.directory import stream_city_capacity, stream_weekly_changes
from starmart.streaming.earnings import stream_earnings_files

__all__ = [
    "stream_birth_totals",
    "stream_births_with_pay",
    "stream_city_capacity",
    "stream_earnings_files",
    "stream_weekly_changes",
]
