"""Scalar column functions: native Spark expressions, no Python per row."""

from eventide.functions.columns import (
    compact_digits,
    composite_key,
    device_class,
    digits_only,
    discounted,
    dwell_ms,
    epoch_window_start,
    format_compact_ts,
    hour_and_tag,
    ip_bucket,
    parse_compact_ts,
    split_keywords,
    tokens,
)

__all__ = [
    "compact_digits", "composite_key", "device_class", "digits_only", "discounted", "dwell_ms",
    "epoch_window_start", "format_compact_ts", "hour_and_tag", "ip_bucket", "parse_compact_ts",
    "split_keywords", "tokens",
]
