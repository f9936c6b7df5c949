"""Grouped aggregates over page views: totals, extremes, counters and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventide.functions import dwell_ms


def dwell_by(views: DataFrame, keys: Sequence[str | Column], with_views: bool = True) -> DataFrame:
    """Total dwell (null when no row has an end) and optionally row count per key."""
    aggs = [F.sum(dwell_ms()).alias("total_dwell_ms")]
    if with_views:
        aggs.insert(0, F.count(F.lit(1)).alias("views"))
    return views.groupBy(*keys).agg(*aggs)


def section_activity(views: DataFrame, keys: Sequence[str] = ("section", "sub_section")) -> DataFrame:
    """Earliest start, latest end and total dwell per key, in one aggregate."""
    return views.groupBy(*keys).agg(
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
        F.sum(dwell_ms()).alias("total_dwell_ms"),
    )


def section_total_last(views: DataFrame) -> DataFrame:
    """One total per section labelled with its greatest sub-section (binary string order)."""
    return views.groupBy("section").agg(
        F.max("sub_section").alias("last_sub_section"),
        F.sum(dwell_ms()).alias("total_dwell_ms"),
    )


def totals_above(views: DataFrame, keys: Sequence[str], above: int | None) -> DataFrame:
    """Dwell per key, keeping only totals strictly above ``above`` (SQL HAVING)."""
    out = dwell_by(views, keys, with_views=False)
    if above is not None:
        out = out.where(F.col("total_dwell_ms") > F.lit(above))
    return out


def merge_count(views: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairwise merges a reduce makes per key: rows minus groups, summed."""
    per_key = views.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("merges"))


def feed_counters() -> dict[str, Column]:
    """Counters over page views: rows, null ends, negative dwell, markers, mobile views."""
    return {
        "rows": F.count(F.lit(1)),
        "null_end": F.count_if(F.col("end_ts").isNull()),
        "negative_dwell": F.count_if(F.col("end_ts") < F.col("start_ts")),
        "markers": F.count_if(F.coalesce(F.col("is_marker"), F.lit(False))),
        "mobile": F.count_if(F.coalesce(F.lower(F.col("device_type")) == "mobile", F.lit(False))),
    }


def observe_counts(df: DataFrame, name: str, counters: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach named counters to ``df``; they are filled by the next action on it,
    in the same pass as the main result."""
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in counters.items()]), obs


def approx_distinct_by(df: DataFrame, keys: Sequence[str | Column], value: Column, name: str,
                       log2_entries: int = 12) -> DataFrame:
    """Distinct counts per key from theta sketches (fixed-size sketch per group).

    A sketch keeps up to 2 ** ``log2_entries`` hashes: groups with fewer distinct
    values are counted exactly, larger ones with a standard error of about
    1.6 % at the default size. Values are counted as text; the sketch would skip
    an empty one, so each gets a character in front.
    """
    text = F.concat(F.lit("="), value.cast("string"))
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(F.theta_sketch_agg(text, log2_entries)).alias(name))


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], value: Column,
                        probs: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles per key; rank error at most ``1 / accuracy`` of the rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.percentile_approx(value, p, accuracy).alias(n) for n, p in probs.items()]
    return df.groupBy(*keys).agg(*aggs)
