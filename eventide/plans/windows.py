"""Window jobs over page views: the flagship report and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import windows as W
from eventide.sources.tables import page_views

SECTION_KEYS = ("section", "sub_section")


def window_report(spark: SparkSession, root: str, size: str = "1 day",
                  slide: str | None = None) -> DataFrame:
    """Per event-time window and (section, sub-section): bounds, event ids in
    arrival order, views and total dwell. Marker views count as data."""
    return W.window_report(page_views(spark, root), SECTION_KEYS, "start_ts", size, slide,
                           presort_seconds=3600)


def tumbling_section_dwell(spark: SparkSession, root: str, size: str = "3 seconds") -> DataFrame:
    """Dwell per section over fixed 3-second windows of start time."""
    return W.window_sum(page_views(spark, root), ["section"], "start_ts", size).drop("views")


def sliding_section_dwell(spark: SparkSession, root: str, size: str = "15 seconds",
                          slide: str = "5 seconds") -> DataFrame:
    """Dwell per section over 15-second windows every 5 seconds."""
    return W.window_sum(page_views(spark, root), ["section"], "start_ts", size, slide).drop("views")


def window_totals(spark: SparkSession, root: str, size: str = "5 seconds",
                  slide: str | None = None) -> DataFrame:
    """Unkeyed views and dwell per window (tumbling by default, sliding with ``slide``)."""
    return W.window_sum(page_views(spark, root), [], "start_ts", size, slide)


def window_rollup(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    """Sub-section window reports merged into section window reports."""
    report = W.window_report(page_views(spark, root), SECTION_KEYS, "start_ts", size,
                             with_ids=False, keep_members=True)
    return W.window_rollup(report, ["section"])


def multi_key_reports(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    """A section report and a topic report per minute from one scan."""
    return W.multi_report(page_views(spark, root),
                          {"section": ["section", "sub_section"], "topic": ["topic"]},
                          "start_ts", size)


def detect_bots(spark: SparkSession, root: str, size: str = "5 seconds", slide: str = "2 seconds",
                above: int = 5) -> DataFrame:
    """Addresses with more than five hits in a 5-second window every 2 seconds."""
    views = page_views(spark, root).select(F.col("user.ip_address").alias("ip_address"), "start_ts")
    return W.count_hits(views, "ip_address", "start_ts", size, slide, above)


def bot_free_section_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Dwell per section and sub-section without any view from a flagged address.

    The flagged addresses are distinct keys of a filtered aggregate; they are
    removed with a left anti join, which Spark broadcasts on its own when the
    flagged set is small and otherwise plans as a shuffled join.
    """
    bots = detect_bots(spark, root).select("ip_address").distinct()
    views = page_views(spark, root)
    kept = views.join(bots, views["user.ip_address"] == bots["ip_address"], "left_anti")
    return kept.groupBy("section", "sub_section").agg(*W.dwell_aggs())


def variable_slide_windows(spark: SparkSession, root: str, size_ms: int = 10_000,
                           default_slide_ms: int = 10_000) -> DataFrame:
    """Window report where each row's own ``slide_ms`` picks its windows."""
    return W.variable_slide_windows(page_views(spark, root), SECTION_KEYS, "start_ts", size_ms,
                                    "slide_ms", default_slide_ms)


def ingestion_time_windows(spark: SparkSession, root: str, size: str = "5 seconds") -> DataFrame:
    """Window report on the arrival stamp instead of the event time."""
    return W.window_report(page_views(spark, root), SECTION_KEYS, "arrival_ts", size)
