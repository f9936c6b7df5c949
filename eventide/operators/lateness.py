"""Progress (watermark) tracking and late-row labelling in batch.

Progress per source is the largest event time among the rows the source
delivered before, minus a delay. Windows are epoch-aligned tumbling windows
on the event time; a window's last instant is ``E = end - 1 ms``. A row is
``on_time`` while progress is below ``E``, ``late`` from ``E`` on, and
``dropped`` once progress reaches ``E + lateness``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import epoch_window_start
from eventide.operators import ordered as O

MS = 1000


def window_last_instant_us(ts: str, size_us: int) -> Column:
    return F.unix_micros(epoch_window_start(ts, size_us)) + F.lit(size_us - MS)


def with_progress(df: DataFrame, source: str, order: Sequence[str], value: Column, out: str,
                  bucket: Column) -> DataFrame:
    """``out``: maximum ``value`` over the source's strictly earlier rows (null if none)."""
    return O.prior_max(df, [source], order, value, bucket, out)


def label_lateness(df: DataFrame, progress_us: Column, ts: str, size_us: int,
                   lateness_us: int) -> Column:
    e = window_last_instant_us(ts, size_us)
    return (F.when(progress_us >= e + F.lit(lateness_us), F.lit("dropped"))
            .when(progress_us >= e, F.lit("late"))
            .otherwise(F.lit("on_time")))


def classify_lateness(df: DataFrame, source: str = "feed_id", order: Sequence[str] = ("arrival_ts", "seq"),
                      ts: str = "start_ts", size_us: int = 3_600_000_000, delay_us: int = 600_000_000,
                      lateness_us: int = 1_800_000_000, bucket_seconds: int = 60) -> DataFrame:
    """Add ``window_start`` and ``status`` (on_time, late or dropped) to every row."""
    with_p = with_progress(df, source, order, F.col(ts), "_pmax",
                           O.time_bucket(order[0], bucket_seconds))
    progress = F.unix_micros(F.col("_pmax")) - F.lit(delay_us)
    return with_p.select(
        "*", epoch_window_start(ts, size_us).alias("window_start"),
        label_lateness(with_p, progress, ts, size_us, lateness_us).alias("status")).drop("_pmax")


def first_dropped(labelled: DataFrame, source: str, order: Sequence[str]) -> DataFrame:
    """Per source and window that lost rows, the place (``first``) of its first dropped row in ``order``."""
    dropped = labelled.where(F.col("status") == "dropped")
    return dropped.groupBy(source, "window_start").agg(F.min(F.struct(*order)).alias("first"))


def dropped_rows(df: DataFrame, first: DataFrame, source: str, order: Sequence[str], ts: str = "start_ts",
                 size_us: int = 3_600_000_000) -> DataFrame:
    """The rows of ``df`` at or after the first dropped one of their window, with ``window_start``.

    ``first`` comes from :func:`first_dropped`. Stored, its size is known, and
    Spark sends it to the rows instead of shuffling them.
    """
    rows = df.withColumn("window_start", epoch_window_start(ts, size_us))
    first = first.select(F.col(source).alias("_source"), F.col("window_start").alias("_window"), "first")
    same = F.col(source).eqNullSafe(F.col("_source")) & F.col("window_start").eqNullSafe(F.col("_window"))
    return rows.join(first, same & (F.struct(*order) >= F.col("first"))).drop("_source", "_window", "first")


def window_firings(labelled: DataFrame, source: str, order: Sequence[str], value: Column) -> DataFrame:
    """Every firing of every (source, window) of a labelled frame.

    A window first fires with all its on-time rows (they all arrive before
    progress passes its end, or it fires at the end of input); each late row
    then fires it again with the rows accepted so far, and dropped rows change
    nothing. A window whose first accepted row is late fires first with that row.
    """
    key = [source, "window_start"]
    rows = labelled.withColumn("_v", value)
    on_time = rows.where(F.col("status") == "on_time").groupBy(*key).agg(
        F.count(F.lit(1)).alias("_on_n"), F.count("_v").alias("_on_nn"), F.sum("_v").alias("_on_sum"))
    # Late rows of one (source, window) arrive only while progress is within
    # the allowed lateness of the window's end, so each group is bounded in
    # time and a plain window over it stays small.
    late = rows.where(F.col("status") == "late")
    so_far = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    late = late.select(*key, F.count(F.lit(1)).over(so_far).alias("_k"),
                       F.count("_v").over(so_far).alias("_k_nn"),
                       F.coalesce(F.sum("_v").over(so_far), F.lit(0)).alias("_k_sum"))
    firsts = on_time.select(*key, F.lit(1).cast("long").alias("emission_no"),
                            F.col("_on_n").alias("views"),
                            F.when(F.col("_on_nn") > 0, F.col("_on_sum")).alias("total_dwell_ms"))
    late = late.join(on_time, key, "left")
    has_first = F.when(F.col("_on_n").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    refires = late.select(
        *key, (has_first + F.col("_k")).cast("long").alias("emission_no"),
        (F.coalesce("_on_n", F.lit(0)) + F.col("_k")).alias("views"),
        F.when(F.coalesce("_on_nn", F.lit(0)) + F.col("_k_nn") > 0,
               F.coalesce("_on_sum", F.lit(0)) + F.col("_k_sum")).alias("total_dwell_ms"))
    return firsts.unionByName(refires)
