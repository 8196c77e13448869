"""Structured Streaming versions of the daily totals, the block totals and the dedupe step."""

from tillpanel.streaming.sales import (
    block_totals_query,
    daily_sales_query,
    first_lines_query,
    read_block_totals,
    read_daily_sales,
    read_first_lines,
    read_silences,
    run_to_end,
    sales_stream,
    selling_days_query,
)

__all__ = [
    "block_totals_query",
    "daily_sales_query",
    "first_lines_query",
    "read_block_totals",
    "read_daily_sales",
    "read_first_lines",
    "read_silences",
    "run_to_end",
    "sales_stream",
    "selling_days_query",
]
