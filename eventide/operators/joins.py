"""Joins: record pairs, dimension lookups and windowed stream-style joins.

Where a join result is only summarised (pair counts, sums over pairs), each
side is aggregated per join key first and the small aggregates are joined:
a hot key with ``a`` rows on one side and ``b`` on the other costs ``a + b``
rows of work instead of ``a * b``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import dwell_ms, epoch_window_start


def join_pairs(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join returning the columns of both sides (``right`` columns win on clashes)."""
    return left.join(right, list(on), how)


def latest_version(dim: DataFrame, key: str, version: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the columns of its row with the greatest ``version``.

    A single aggregate with ``max_by`` (partially combined before the shuffle);
    exact copies of the latest version are one version.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version))
    return dim.groupBy(key).agg(latest.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def enrich_lookup(facts: DataFrame, dim: DataFrame, key: str, version: str,
                  cols: Sequence[str]) -> DataFrame:
    """Add ``cols`` of the latest dimension version to every fact row.

    A left join against a table with one row per key, so rows never multiply
    and unmatched facts get nulls. The join is planned from statistics: with
    adaptive execution Spark turns it into a broadcast join at run time when
    the deduplicated dimension measures under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and otherwise keeps a
    shuffled join whose skewed partitions (a front page) are split.
    """
    return facts.join(latest_version(dim, key, version, cols), key, "left")


def pair_counts(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows each side has per key and the number of pairs an inner join would give."""
    ca = a.groupBy(key).agg(F.count(F.lit(1)).alias("a_views"))
    cb = b.groupBy(key).agg(F.count(F.lit(1)).alias("b_views"))
    return ca.join(cb, key).select(key, "a_views", "b_views",
                                   (F.col("a_views") * F.col("b_views")).alias("pairs"))


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str, right_ts: str,
                size_us: int) -> DataFrame:
    """All pairs with equal keys in the same epoch-aligned tumbling window.

    Not an interval join: rows 1 microsecond apart across a window edge do
    not pair. ``window_start`` is added to both sides and becomes a join key.
    """
    lw = left.withColumn("window_start", epoch_window_start(left_ts, size_us))
    rw = right.withColumn("window_start", epoch_window_start(right_ts, size_us))
    return lw.join(rw, [*keys, "window_start"])


def window_join_total(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str,
                      size_us: int, value: Column | None = None) -> DataFrame:
    """Per key: pairs of a windowed join and the sum over pairs of the right side's value.

    Each side is reduced to (key, window) counts and sums, then
    ``pairs = sum(n_left * n_right)`` and ``right sum = sum(n_left * s_right)``.
    """
    v = dwell_ms() if value is None else value
    lw = (left.select(*keys, epoch_window_start(ts, size_us).alias("_w"))
          .groupBy(*keys, "_w").agg(F.count(F.lit(1)).alias("_nl")))
    rw = (right.select(*keys, epoch_window_start(ts, size_us).alias("_w"), v.alias("_v"))
          .groupBy(*keys, "_w").agg(F.count(F.lit(1)).alias("_nr"), F.sum("_v").alias("_sr")))
    joined = lw.join(rw, [*keys, "_w"])
    return joined.groupBy(*keys).agg(
        F.sum(F.col("_nl") * F.col("_nr")).alias("pairs"),
        F.sum(F.col("_nl") * F.col("_sr")).alias("right_dwell_ms"),
    )


def join_broadcast(left: DataFrame, right: DataFrame, on: list[str], small: str = "right",
                   how: str = "inner", max_rows: int = 1_000_000) -> DataFrame:
    """Join with one side declared small: it is broadcast only after counting it
    within ``max_rows``; a larger side falls back to a shuffled join."""
    side = right if small == "right" else left
    if side.count() <= max_rows:
        side = F.broadcast(side)
    return left.join(side, on, how) if small == "right" else side.join(right, on, how)
