"""Readers: served tables, the raw order feed, API payloads and lake files."""

from cartlytics.sources.tables import (
    read_api_responses,
    read_lake_files,
    read_order_feed,
    read_order_products,
    read_orders,
    read_table,
)

__all__ = [
    "read_api_responses",
    "read_lake_files",
    "read_order_feed",
    "read_order_products",
    "read_orders",
    "read_table",
]
