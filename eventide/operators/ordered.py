"""Per-key scans in a stated order that stay parallel when one key is huge.

A running value per key (a cumulative sum, a row number, the maximum of all
earlier rows, the previous row's value) is naturally a window function over
``partitionBy(key)``, which puts all rows of a key in one task: a source or
section holding a third of the data would run on one core. These helpers
cut each key into buckets of its order column (for example one minute of
arrival time) and compute in three steps:

1. a partial aggregate per (key, bucket), a small table;
2. the prefix of those partials over earlier buckets, a window over the
   small table;
3. the in-bucket running value, a window over ``partitionBy(key, bucket)``
   whose first row is the carried prefix.

The prefix enters step 3 as a row of its own, so the rows are shuffled and
sorted once and no join has to hold them. A scan can leave its rows in their
buckets for a second one in the same order. ``bucket`` must not decrease along
``order`` within a key. Rows with a null key column are a key of their own:
the key columns are compared as one struct, whose null fields are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.udf import python_partitions

UNBOUNDED = Window.unboundedPreceding

#: The columns by which a scan's rows lie together and in order, before the scan's own order.
PLACE = ["_key", "_b", "_is_row"]


def time_bucket(ts: str | Column, width_seconds: int = 60) -> Column:
    """Bucket number of a timestamp: whole ``width_seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000)).cast("long")


def as_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the key columns as one column ``_key`` that is never null."""
    return df.withColumn("_key", F.struct(*keys))


def _bucketed(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """``df`` with ``_key`` and its bucket ``_b``; rows without a bucket are in one before all others."""
    return as_key(df, keys).withColumn("_b", F.coalesce(bucket, F.lit(-2**63)))


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _led_by(rows: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` and the carried row of each of their buckets, which has ``_is_row`` false and so sorts first.

    Adaptive execution merges partitions until there is one for each core, so
    that a task's sort grows with the input; an explicit number is left alone.
    The ``keys`` are shuffled once, in ``_key``, and taken from there.
    """
    both = rows.drop(*keys).withColumn("_is_row", F.lit(True)).unionByName(carry.withColumn("_is_row", F.lit(False)), allowMissingColumns=True)
    return both.repartition(python_partitions(rows), "_key", "_b").withColumns({k: F.col("_key")[k] for k in keys})


def _rows_of(led: DataFrame, df: DataFrame, names: Sequence[str], keep_buckets: bool = False) -> DataFrame:
    """The rows of ``df`` in ``led``, with the new columns ``names``."""
    return led.where("_is_row").select(*dict.fromkeys([*df.columns, *names]), *(PLACE if keep_buckets else []))


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 values: dict[str, Column], bucket: Column, keep_buckets: bool = False) -> DataFrame:
    """Inclusive cumulative sums per key in ``order``, one output column per value
    (nulls add 0). Rows equal in ``order`` are summed one at a time in an
    arbitrary order.

    With ``keep_buckets`` the result still has the columns ``PLACE``: a join on
    ``_key`` and ``_b`` doesn't shuffle or sort its rows again.
    """
    names = list(values)
    b = _bucketed(df, keys, bucket)
    for i, n in enumerate(names):
        b = b.withColumn(f"_v{i}", F.coalesce(values[n], F.lit(0)))
    per_bucket = b.groupBy("_key", "_b").agg(*[F.sum(f"_v{i}").alias(f"_bs{i}") for i in range(len(names))])
    prior = Window.partitionBy("_key").orderBy("_b").rowsBetween(UNBOUNDED, -1)
    carry = per_bucket.select("_key", "_b", *[
        F.coalesce(F.sum(f"_bs{i}").over(prior), F.lit(0)).alias(f"_v{i}") for i in range(len(names))])
    led = _led_by(b, carry, keys)
    w = Window.partitionBy("_key", "_b").orderBy("_is_row", *_order_cols(order)).rowsBetween(UNBOUNDED, 0)
    sums = led.withColumns({n: F.sum(f"_v{i}").over(w) for i, n in enumerate(names)})
    return _rows_of(sums, df, names, keep_buckets)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: Column,
                bucket: Column, out: str, keep_buckets: bool = False) -> DataFrame:
    """Inclusive cumulative sum of ``value`` per key in ``order`` (nulls add 0)."""
    return running_sums(df, keys, order, {out: value}, bucket, keep_buckets)


def row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column,
               out: str, keep_buckets: bool = False) -> DataFrame:
    """1-based position per key in ``order``; ties get distinct numbers in arbitrary order."""
    return running_sum(df, keys, order, F.lit(1).cast("long"), bucket, out, keep_buckets)


def prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: Column,
              bucket: Column, out: str, keep_buckets: bool = False) -> DataFrame:
    """Maximum of ``value`` over the key's rows strictly earlier in ``order``.

    Rows equal in every ``order`` column are not earlier than each other, so
    exact copies get the same result. Null when there is no earlier non-null value.
    With ``keep_buckets`` the result still has the columns ``PLACE``.
    """
    ocols = _order_cols(order)
    b = _bucketed(df, keys, bucket)
    per_bucket = b.withColumn("_v", value).groupBy("_key", "_b").agg(F.max("_v").alias("_bm"))
    carry = per_bucket.select(
        "_key", "_b",
        F.max("_bm").over(Window.partitionBy("_key").orderBy("_b").rowsBetween(UNBOUNDED, -1)).alias("_v"))
    # Rows are shuffled without their value, which is made from their columns where they arrive.
    led = _led_by(b, carry, keys).withColumn("_v", F.when(F.col("_is_row"), value).otherwise(F.col("_v")))
    before = F.max("_v").over(Window.partitionBy("_key", "_b").orderBy("_is_row", *ocols).rowsBetween(UNBOUNDED, -1))
    led = led.withColumn("_pre", F.struct(before.isNotNull().alias("known"), before.alias("v")))
    # The running maximum never falls, so among rows equal in order the first
    # one (the smallest (known, v) pair) saw exactly the strictly earlier rows.
    peers = Window.partitionBy("_key", "_b", "_is_row", *ocols)
    return _rows_of(led.withColumn(out, F.min("_pre").over(peers)["v"]), df, [out], keep_buckets)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str,
                   bucket: Column, out: str, default: Column | None = None) -> DataFrame:
    """``value`` of the previous row per key in ``order`` (``default`` for the first).

    This is ``lag`` inside a bucket, which begins with the last value of the
    key's closest earlier non-empty bucket. Rows that still have the columns
    ``PLACE`` of a scan with the same keys, order and buckets stay where they
    are, in the order they have: only the last value of each bucket is shuffled.
    """
    ocols = _order_cols(order)
    if set(PLACE) <= set(df.columns):
        near = F.lag(F.struct(F.col(value).alias("v"))).over(Window.partitionBy("_key", "_b").orderBy("_is_row", *ocols))
        rows = df.withColumn("_near", near).join(_last_before(df, ocols, value), ["_key", "_b"])
        return rows.withColumn(out, _carried(F.coalesce("_near", "_carry"), default)).drop(*PLACE, "_near", "_carry")
    names = [f"_o{i}" for i in range(len(ocols))]
    b = _bucketed(df, keys, bucket).select("*", *[c.alias(n) for c, n in zip(ocols, names)])
    carry = _last_before(b, names, value).select("_key", "_b", _carried(F.col("_carry"), default).alias("_value"))
    led = _led_by(b.withColumn("_value", F.col(value)), carry, keys)
    in_bucket = Window.partitionBy("_key", "_b").orderBy("_is_row", *names)
    return _rows_of(led.withColumn(out, F.lag("_value").over(in_bucket)), df, [out])


def _last_before(b: DataFrame, order: Sequence[str | Column], value: str) -> DataFrame:
    """Per bucket, ``_carry``: the last ``value`` (as ``v``) of the key's bucket before; null for the first."""
    last = b.groupBy("_key", "_b").agg(F.max_by(F.col(value), F.struct(*order)).alias("v"))
    return last.select("_key", "_b", F.lag(F.struct("v")).over(Window.partitionBy("_key").orderBy("_b")).alias("_carry"))


def _carried(carry: Column, default: Column | None) -> Column:
    return carry["v"] if default is None else F.when(carry.isNull(), default).otherwise(carry["v"])
