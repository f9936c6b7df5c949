"""Projections, filters, routing, ordering, set operations and distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import device_class, dwell_ms


def view_dwell(views: DataFrame) -> DataFrame:
    """One (seq, page, section, sub-section, topic, dwell) row per view."""
    return views.select("seq", "page_id", "section", "sub_section", "topic",
                        dwell_ms().alias("dwell_ms"))


def project_user(views: DataFrame, *fields: str) -> DataFrame:
    """Lift fields of the nested reader struct to top-level columns."""
    return views.select("*", *[F.col(f"user.{f}").alias(f) for f in fields])


def long_reads(views: DataFrame, min_ms: int = 6000) -> DataFrame:
    """Views whose dwell is strictly above ``min_ms`` (null ends never pass)."""
    return views.withColumn("dwell_ms", dwell_ms()).where(F.col("dwell_ms") > F.lit(min_ms))


def section_like(views: DataFrame, prefix: str, column: str = "section") -> DataFrame:
    """Rows whose ``column`` starts with ``prefix``, case-sensitive (SQL ``LIKE 'p%'``).

    ``startswith`` is pushed to the Parquet reader as a ``StringStartsWith`` filter.
    """
    return views.where(F.col(column).startswith(prefix))


def route(df: DataFrame, label: Column, name: str = "route") -> DataFrame:
    """Tag every row with its output; write with ``partitionBy(name)`` for one pass."""
    return df.withColumn(name, label)


def route_by_device(views: DataFrame) -> DataFrame:
    return route(views, device_class("device_type"))


def split_routes(df: DataFrame, name: str = "route") -> dict[str, DataFrame]:
    """Named outputs of a routed frame (one filter each, for separate sinks)."""
    values = [r[0] for r in df.select(name).distinct().collect()]
    return {v: df.where(F.col(name) == v) for v in values}


def distinct_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def first_row(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one that comes first in ``order``; exact copies are one row."""
    row = F.min_by(F.struct(*[F.col(c) for c in df.columns if c != key]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(row.alias("_first")).select(key, "_first.*")


def distinct_items(df: DataFrame, array_col: str, name: str) -> DataFrame:
    """Distinct non-empty items over all arrays of ``array_col``."""
    return (df.select(F.explode(F.col(array_col)).alias(name))
            .where(F.col(name).isNotNull() & (F.col(name) != ""))
            .distinct())


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set union by position."""
    return a.union(b).distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by position."""
    return a.union(b)


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag difference: ``max(n - m, 0)`` copies of a tuple."""
    return a.exceptAll(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Plain set difference."""
    return a.subtract(b)


def order_by(df: DataFrame, *cols: str, spread: Sequence[str] = ()) -> DataFrame:
    """Global ascending order, nulls first (a range-partitioned sort).

    Rows equal in ``cols`` may come in any order; ``spread`` columns are
    hashed into a final sort key so that a very common value is split over
    several range partitions instead of landing in one.
    """
    keys = [F.col(c).asc_nulls_first() for c in cols]
    if spread:
        keys.append(F.xxhash64(*spread))
    return df.orderBy(*keys)


def sort_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Cluster rows by ``keys`` and sort each cluster by ``order``, without a global sort."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def partition_by_expr(df: DataFrame, n: int, expr: Column, name: str = "partition") -> DataFrame:
    """Place each row in the Spark partition given by ``expr`` (0..n-1).

    ``repartitionById`` uses the value itself as the partition number instead
    of hashing it, so partition ``i`` holds exactly the rows with ``expr = i``.
    """
    tagged = df.withColumn(name, expr.cast("int"))
    return tagged.repartitionById(n, F.col(name))


def rebalance(df: DataFrame, n: int, by: Sequence[str] | None = None, seed: int = 42) -> DataFrame:
    """Spread rows evenly over ``n`` partitions: round-robin, or by a seeded hash of ``by``."""
    if by:
        return df.repartition(n, F.xxhash64(*[F.col(c) for c in by], F.lit(seed)))
    return df.repartition(n)
