"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` but the smallest of each component.

    ``component`` is the smallest node that links reach. Star contraction: each
    round points the larger end of every edge at the smallest neighbour of its
    smaller end, then ties the smaller neighbours of a node to the smallest of
    them, until each node has one edge, to the root. Path lengths shrink by
    half a round, and the edges never grow in number. Null ends and loops are
    ignored; an empty table gives an empty result.
    """
    e = cut(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
            .where("a is not null and b is not null and a != b").distinct())
    before = None
    while (now := _digest(e)) != before:
        before = now
        e = cut(_tie(_jump(e)))
    return e.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _lowest(e: DataFrame) -> DataFrame:
    return e.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("low"))


def _jump(e: DataFrame) -> DataFrame:
    return (e.join(_lowest(e), F.col("v") == F.col("n"), "left")
            .select("u", F.coalesce("low", "v").alias("v")).distinct())


def _tie(e: DataFrame) -> DataFrame:
    low = _lowest(e)
    rest = e.join(low, F.col("u") == F.col("n")).where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return low.toDF("u", "v").unionByName(rest).distinct()


def _digest(e: DataFrame) -> tuple:
    return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
