"""Contiguous shards of nearly equal size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import PART_BITS, in_order, read_table, with_columns

#: What a document takes in a shard beside its text.
OVERHEAD = 16


def balanced_shards(rows: DataFrame, shards: int, size_col: str = "size", id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, the row's place in it from 0.

    Shards are runs of the rows in order of their id, cut where the sizes so
    far reach equal parts of the total; a row belongs to the part that holds
    its middle, so a shard misses its target by one row's size at most. Each
    partition of the sorted rows gives one total, and the sums before it place
    its rows. Null ids come first. Sizes must be positive; null counts as 1.
    Rows of equal id keep any order, which is stored. With fewer rows than
    shards, or with rows larger than a part, some shards are empty. Columns
    named like a new one are replaced.
    """
    packed = rows.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(size_col), F.lit(1)).cast("long").alias("weight"))
    placed = in_order(packed, ["id"]).drop("id")
    part = F.shiftright("at", PART_BITS)
    totals = placed.groupBy(part.alias("part")).agg(F.sum("weight").alias("size"), F.count("*").alias("n")).orderBy("part").collect()
    sizes, counts = ([0, *np.cumsum([r[c] for r in totals], dtype=np.int64).tolist()] for c in ("size", "n"))
    before = {r.part: (size, n) for r, size, n in zip(totals, sizes, counts)}
    # Twice each target, as middles lie on half sizes.
    targets = np.array([-(-2 * k * sizes[-1] // shards) for k in range(1, shards)], np.int64)

    def place(batches, first=None):
        """Adds each row's shard, and its number among all rows or, after ``first``, in its shard."""
        held, size, n = None, 0, 0
        for b in batches:
            if not b.num_rows:
                continue
            own = b.column("at")[0].as_py() >> PART_BITS
            if own != held:
                held, (size, n) = own, before[own]
            weight = b.column("weight").to_numpy()
            ends = size + np.cumsum(weight)
            shard = np.searchsorted(targets, 2 * ends - weight, side="right")
            number = np.arange(n, n + len(weight))
            size, n = int(ends[-1]), n + len(weight)
            slot = number if first is None else number - first[shard]
            kept = [c for c in b.schema.names if c not in ("at", "weight")]
            yield pa.RecordBatch.from_arrays([b.column(c) for c in kept] + [pa.array(shard.astype(np.int32)), pa.array(slot)], [*kept, "shard", "slot"])

    found = placed.select("at", "weight").mapInArrow(place, "shard int, slot bigint").groupBy("shard").agg(F.min("slot")).collect()
    first = np.zeros(shards, np.int64)
    for shard, number in found:
        first[shard] = number
    out = placed.mapInArrow(lambda batches: place(batches, first), f"row {placed.schema['row'].dataType.simpleString()}, shard int, slot bigint")
    return with_columns(out, "row", ["shard", "slot"])


def text_size(text_col: str = "text"):
    """Bytes that a document takes in a shard."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + OVERHEAD).cast("long")


def write_shards(docs: DataFrame, path: str, shards: int, text_col: str = "text", id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet, one folder ``shard=<number>`` for each shard; a new ``path`` is needed.

    The sorted partitions are written as they lie, so a task writes one run of
    rows for each shard that it touches.
    """
    sized = docs.withColumn("size", text_size(text_col))
    balanced_shards(sized, shards, id_col=id_col).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, the checksum of its text (0 for null), and its place in one of 40 shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", text_size().alias("size"), F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"), F.lit("bytes").alias("law"))
    return balanced_shards(docs, 40).withColumn("grown_shard", F.lit(None).cast("int"))
