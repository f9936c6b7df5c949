"""Count-based windows over rows numbered in a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_windows(df: DataFrame, keys: Sequence[str], row_no: str, value: Column, n: int,
                  out: str = "total_dwell_ms") -> DataFrame:
    """Sum of ``value`` over rows ``n*w-n+1 .. n*w`` per key; incomplete tails give nothing."""
    grouped = df.groupBy(*keys, (F.floor((F.col(row_no) - 1) / n) + 1).cast("long").alias("window_no"))
    return (grouped.agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias(out))
            .where(F.col("_n") == n).drop("_n"))


def sliding_count_windows(df: DataFrame, keys: Sequence[str], row_no: str, value: Column, n: int,
                          step: int, out: str = "total_dwell_ms") -> DataFrame:
    """At every row ``r`` divisible by ``step``: the sum over rows ``max(1, r-n+1) .. r``.

    Each row is sent to the (at most ``n``) emitting rows that cover it, so
    the work is one explode and one keyed aggregate.
    """
    targets = F.filter(F.sequence(F.col(row_no), F.col(row_no) + (n - 1)),
                       lambda r: F.pmod(r, F.lit(step)) == 0)
    spread = df.select(*keys, F.col(row_no), value.alias("_v"), F.explode(targets).alias("row_no_out"))
    grouped = spread.groupBy(*keys, "row_no_out").agg(
        F.max(F.col(row_no) == F.col("row_no_out")).alias("_has_row"),
        F.sum("_v").alias(out))
    return (grouped.where("_has_row").select(*keys, F.col("row_no_out").alias("row_no"), out))


def fixed_panes(df: DataFrame, keys: Sequence[str], pos: str, n: int) -> Column:
    """Pane number (from 1) of a row at 1-based position ``pos`` when cutting every ``n`` rows."""
    return (F.floor((F.col(pos) - 1) / n) + 1).cast("long")
