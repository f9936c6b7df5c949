"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root, work_path


#: Bytes of a batch that Spark hands to Python; rows may hold very long texts.
BATCH_BYTES = 8 << 20
#: Where ``monotonically_increasing_id`` keeps the partition.
PART_BITS = 33


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``; texts go to Python in small batches from now on."""
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written as Parquet to the shared folder, which takes less room than a checkpoint."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_columns(df: DataFrame, row: str, new: list[str]) -> DataFrame:
    """The fields of struct column ``row`` followed by columns ``new``, which replace fields of the same name."""
    fields = [f for f in df.schema[row].dataType.names if f.lower() not in {n.lower() for n in new}]
    return df.select(*[F.col(row).getField(f).alias(f) for f in fields], *new)


def in_order(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` sorted by ``keys`` over all partitions and stored; ``at`` ascends in that order.

    ``at >> PART_BITS`` is the row's partition and the lower bits its place in it.
    """
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return cut(ordered.withColumn("at", F.monotonically_increasing_id()))


def numbered(rows: DataFrame, keys: list[str], group: str) -> DataFrame:
    """``rows`` with ``pos``, their place from 0 among the rows of their ``group`` by ``keys``, and ``n``, the group's size.

    Each partition counts its rows of each group, and the counts are added up
    over partitions, so that a large group is numbered by many tasks. ``group``
    must not be null.
    """
    placed = in_order(rows, [group, *keys]).withColumn("part", F.shiftright("at", PART_BITS))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("part", group).agg(F.min("at").alias("first"), F.count("*").alias("here"))
              .withColumn("before", F.coalesce(F.sum("here").over(earlier), F.lit(0)))
              .withColumn("n", F.sum("here").over(Window.partitionBy(group))))
    return placed.join(starts, ["part", group]).withColumn("pos", F.col("at") - F.col("first") + F.col("before")).drop("part", "at", "first", "here", "before")


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, empty for null."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], least: int = 20_000) -> Iterator[pa.Table]:
    """Regroup the batches of a partition sorted by ``keys`` so that no key spans two tables.

    A table holds at least ``least`` rows (but the last one) and the rest of its last key.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        table = pa.Table.from_batches(held)
        starts = np.flatnonzero(key_starts(table, keys))
        if starts[-1] > 0:
            yield table.slice(0, starts[-1])
            held = table.slice(starts[-1]).combine_chunks().to_batches()
        else:
            held = table.combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def key_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """True at each row whose key differs from that of the row before."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for k in keys:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new
