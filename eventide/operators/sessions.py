"""Gap sessions: a key's rows split wherever its time jumps by more than a gap.

The rows are shuffled once into (key, time bucket) partitions. Inside a
bucket, a row starts a session when the previous row of its key is more than
the gap before it; the first row of a bucket compares with the last time of
the key's previous non-empty bucket, found with a window over the small
per-bucket table, which also carries in the latest session start from
earlier buckets. A very active key is thus spread over as many tasks as it
has buckets. Rows with equal times always share a session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import UNBOUNDED, as_key, time_bucket
from eventide.operators.udf import python_partitions


def with_gap_session(df: DataFrame, keys: Sequence[str], ts: str, gap_us: int,
                     split_on_equal: bool = False, bucket_seconds: int = 3600,
                     out: str = "session_start") -> DataFrame:
    """Add ``out``: the first time of the row's gap session within its key.

    A session starts at a key's first time and wherever the next distinct
    time is more than ``gap_us`` after the previous one (at least ``gap_us``
    when ``split_on_equal``). Rows with a null key column are a key of their own;
    rows without a time are left out.
    """
    # The key travels once, in ``_key``, so that both scans of a bucket's rows read one shuffle.
    columns, restored = dict.fromkeys([*df.columns, out]), {k: F.col("_key")[k] for k in keys}
    df, keys = as_key(df, keys).drop(*keys), ["_key"]

    def cut(later, earlier):
        diff = F.unix_micros(later) - F.unix_micros(earlier)
        return diff >= F.lit(gap_us) if split_on_equal else diff > F.lit(gap_us)

    rows = df.withColumn("_b", time_bucket(ts, bucket_seconds)).where(F.col("_b").isNotNull())
    # Adaptive execution would merge narrow rows into few partitions with large sorts.
    rows = rows.repartition(python_partitions(rows), *keys, "_b")
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(ts)
    rows = rows.withColumn("_prev", F.lag(ts).over(in_bucket))
    rows = rows.withColumn("_local", F.when(F.col("_prev").isNotNull() & cut(F.col(ts), F.col("_prev")),
                                            F.col(ts)))
    buckets = rows.groupBy(*keys, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                            F.max("_local").alias("_last_local"))
    over_buckets = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last").over(over_buckets)
    buckets = buckets.withColumn("_first_new", prev_last.isNull() | cut(F.col("_first"), prev_last))
    own = F.greatest(F.col("_last_local"), F.when(F.col("_first_new"), F.col("_first")))
    buckets = buckets.withColumn("_own", own)
    buckets = buckets.select(*keys, "_b", "_first", "_first_new",
                             F.max("_own").over(over_buckets.rowsBetween(UNBOUNDED, -1)).alias("_carry"))
    rows = rows.join(buckets, [*keys, "_b"])
    starts_here = F.col("_local").isNotNull() | ((F.col(ts) == F.col("_first")) & F.col("_first_new"))
    rows = rows.withColumn("_start", F.when(starts_here, F.col(ts)))
    running = F.max("_start").over(in_bucket.rangeBetween(UNBOUNDED, 0))
    return rows.withColumns({out: F.greatest(running, F.col("_carry")), **restored}).select(*columns)
