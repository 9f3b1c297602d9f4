"""Structured Streaming jobs; see ``lantern.streaming.jobs``."""

from lantern.streaming.jobs import (
    conversation_headers_live,
    current_headers,
    fold_stream_live,
    header_table,
    hourly_series_stream,
    in_ranges,
    ingest_log_stream,
    latest_version,
    overview_stream,
    provider_breakdown_stream,
    read_stream,
    replay_table,
)

__all__ = [
    "conversation_headers_live",
    "current_headers",
    "fold_stream_live",
    "header_table",
    "hourly_series_stream",
    "in_ranges",
    "ingest_log_stream",
    "latest_version",
    "overview_stream",
    "provider_breakdown_stream",
    "read_stream",
    "replay_table",
]
