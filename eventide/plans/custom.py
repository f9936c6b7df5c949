"""Jobs built from caller-supplied functions, with the example functions they run.

Each example is an ordinary pandas function; the jobs show how such
functions are applied per row, per partition, per group, per partial
aggregate and per window without leaving Spark's parallelism.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import dwell_ms
from eventide.operators import ordered as O
from eventide.operators import udf as U
from eventide.sources.tables import page_views

VIEW_DWELL_SCHEMA = "seq bigint, page_id bigint, section string, sub_section string, topic string, dwell_ms bigint"


def _dwell_frame(views: DataFrame) -> DataFrame:
    return views.select("seq", "page_id", "section", "sub_section", "topic", "start_ts", "end_ts")


def _dwell_ms(batch: pd.DataFrame) -> pd.Series:
    """End minus start in whole milliseconds as nullable integers."""
    start = pd.to_datetime(batch["start_ts"])
    end = pd.to_datetime(batch["end_ts"])
    micros = (end - start).dt.total_seconds() * 1_000_000
    return (micros.round() // 1000).astype("Int64")


def long_view_rows(batch: pd.DataFrame, min_ms: int = 6000) -> pd.DataFrame:
    """Example row function: each view's dwell in ms, keeping views above ``min_ms``."""
    dwell = _dwell_ms(batch)
    out = batch[["seq", "page_id", "section", "sub_section", "topic"]].assign(dwell_ms=dwell)
    return out[(out["dwell_ms"] > min_ms).fillna(False)].astype({"dwell_ms": "int64"})


def map_rows(spark: SparkSession, root: str, min_ms: int = 6000) -> DataFrame:
    """A caller's map-and-filter function (dwell of views above ``min_ms``) on every view."""
    return U.map_rows(_dwell_frame(page_views(spark, root)), lambda b: long_view_rows(b, min_ms),
                      VIEW_DWELL_SCHEMA)


def keyword_rows(batch: pd.DataFrame) -> pd.DataFrame:
    """Example flat-map function: one (seq, position, keyword) row per keyword of a view."""
    exploded = batch[["seq", "keywords"]].explode("keywords")
    exploded = exploded[exploded["keywords"].notna()]
    exploded["position"] = exploded.groupby(level=0).cumcount()
    return exploded.rename(columns={"keywords": "keyword"})[["seq", "position", "keyword"]].reset_index(drop=True)


def flat_map_rows(spark: SparkSession, root: str) -> DataFrame:
    """A caller's function returning any number of rows per view: its keywords."""
    views = page_views(spark, root).select("seq", "keywords")
    return U.flat_map_rows(views, keyword_rows, "seq bigint, position bigint, keyword string")


def device_lookup() -> dict[str, str]:
    """Example one-time setup: the device classes, built once per partition."""
    return {"mobile": "phone", "tablet": "tablet", "browser": "desktop"}


def classify_devices(lookup: dict[str, str], batch: pd.DataFrame) -> pd.DataFrame:
    """Example partition function: a device class for every view from the lookup."""
    norm = batch["device_type"].str.strip().str.lower()
    return pd.DataFrame({"seq": batch["seq"], "device_type": batch["device_type"],
                         "device_class": norm.map(lookup).fillna("unknown")})


def map_partitions(spark: SparkSession, root: str) -> DataFrame:
    """A caller's function with one-time setup per partition: device classes."""
    views = page_views(spark, root).select("seq", "device_type")
    return U.map_partitions(views, device_lookup, classify_devices,
                            "seq bigint, device_type string, device_class string")


SECTION_TOTAL_SCHEMA = "section string, sub_section string, views bigint, total_dwell_ms bigint"


def section_total(group: pd.DataFrame) -> list[tuple]:
    """Example group function: views and total dwell of one (section, sub-section) group.

    Its output has its input's columns, so it also reduces its own partial
    results (nulls are skipped; the total is null when no row has a dwell).
    """
    dwell = group["total_dwell_ms"]
    total = int(dwell.sum()) if dwell.notna().any() else None
    return [(group["section"].iat[0], group["sub_section"].iat[0], int(group["views"].sum()), total)]


def reduce_groups(spark: SparkSession, root: str) -> DataFrame:
    """A caller's group function (views and dwell per section and sub-section)
    applied to start-sorted groups, reduced hour slice by hour slice first."""
    views = page_views(spark, root).select("section", "sub_section", "start_ts",
                                           F.lit(1).cast("long").alias("views"),
                                           dwell_ms().alias("total_dwell_ms"))
    return U.reduce_groups(views, ["section", "sub_section"], _without_start, SECTION_TOTAL_SCHEMA,
                           order=["start_ts"], split_by=O.time_bucket("start_ts", 3600))


def _without_start(group: pd.DataFrame) -> pd.DataFrame:
    return section_total(group.drop(columns=["start_ts"], errors="ignore"))


def section_partials(batch: pd.DataFrame) -> pd.DataFrame:
    """Example combine function: views and dwell per section and sub-section of a batch."""
    frame = pd.DataFrame({"section": batch["section"], "sub_section": batch["sub_section"],
                          "views": np.ones(len(batch), dtype="int64"), "total_dwell_ms": _dwell_ms(batch)})
    return section_merge(frame)


def section_merge(partials: pd.DataFrame) -> pd.DataFrame:
    """Example merge function: partial rows to one row per (section, sub-section)."""
    grouped = partials.groupby(["section", "sub_section"], sort=False, dropna=False)
    out = grouped.agg(views=("views", "sum"), total_dwell_ms=("total_dwell_ms", lambda d: d.sum(min_count=1)))
    out = out.reset_index()
    out["total_dwell_ms"] = out["total_dwell_ms"].astype("Int64")
    return out[["section", "sub_section", "views", "total_dwell_ms"]]


def combine_reduce(spark: SparkSession, root: str) -> DataFrame:
    """A caller's partial aggregate per partition and final merge per key:
    views and dwell per section and sub-section."""
    views = page_views(spark, root).select("section", "sub_section", "start_ts", "end_ts")
    return U.combine_reduce(views, ["section", "sub_section"], section_partials, section_merge,
                            SECTION_TOTAL_SCHEMA)


WINDOW_SUMMARY_SCHEMA = ("window_start timestamp, window_end timestamp, section string, views bigint, "
                         "total_dwell_ms bigint")


def busy_window_summary(key: tuple, rows: pd.DataFrame, min_views: int = 2) -> list[tuple]:
    """Example window function: a summary row of a (window, section) group, or
    nothing when it holds fewer than ``min_views`` views."""
    if len(rows) < min_views:
        return []
    dwell = rows["dwell_ms"]
    total = int(dwell.sum()) if dwell.notna().any() else None
    return [(key[0], key[1], key[2], len(rows), total)]


def apply_window(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    """A caller's function over each 10-second window per section, emitting
    only windows with at least two views."""
    views = page_views(spark, root).select("section", "start_ts", dwell_ms().alias("dwell_ms"))
    return U.apply_window(views, ["section"], "start_ts", size,
                          lambda key, rows: busy_window_summary(key, rows), WINDOW_SUMMARY_SCHEMA)
