"""Choose the documents most like good ones, by importance resampling over hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.common import cut, read_table, text_bytes

BUCKETS = 1 << 18


def _buckets(text: bytes) -> np.ndarray:
    """A bucket for each word and each pair of words, A-Z lower-cased."""
    digest = xxhash.xxh64_intdigest
    words = np.fromiter(map(digest, text.lower().split()), np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def learn_ratio(rows: DataFrame, smooth: float = 1.0) -> np.ndarray:
    """log of the target model's over the raw model's probability of each bucket.

    ``rows(text, target)``: all texts make the raw model, those with ``target``
    the target's. The raw counts are scaled to the target's total, and
    ``smooth`` is added to both, so that rare buckets say little. Each task
    sends two counts for each bucket at most.
    """
    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for b in batches:
            for t, target in zip(text_bytes(b.column("text")), b.column("target").to_pylist()):
                at = _buckets(t)
                np.add.at(total[0], at, 1)
                if target:
                    np.add.at(total[1], at, 1)
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0][at]), pa.array(total[1][at])], ["at", "raw", "target"])

    counts = rows.mapInArrow(count, "at bigint, raw bigint, target bigint").groupBy("at").agg(F.sum("raw"), F.sum("target"))
    total = np.zeros((2, BUCKETS))
    for at, raw, target in counts.collect():
        total[:, at] = raw, target
    expected = total[0] * (total[1].sum() / max(1, total[0].sum()))
    return np.log((total[1] + smooth) / (expected + smooth)).astype(np.float32)


def resample(docs: DataFrame, good: DataFrame, share: float, max_target: int = 10_000, seed: int = 0) -> DataFrame:
    """``(doc_id, log_weight, key, kept)`` of every row: ``share`` of the rows are kept, drawn by weight.

    ``good(doc_id)`` names target documents; ``max_target`` of them at most, by
    a hash of the id, make the target model. A text's ``log_weight`` is the
    summed log ratio of its n-grams, and ``key`` that plus Gumbel noise, so the
    highest keys are a draw without replacement. Rows with equal keys, as
    repeated rows have, are kept together. A null text has weight zero.
    """
    chosen = good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(max_target).withColumn("target", F.lit(True))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
    ratio = learn_ratio(rows.select("text", F.coalesce("target", F.lit(False)).alias("target")))

    @arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratio[_buckets(t)].sum(dtype=np.float64)) for t in text_bytes(texts)], pa.float64())

    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = cut(docs.select("doc_id", weight("text").alias("log_weight")).withColumn("key", F.col("log_weight") - F.log(-F.log(even))))
    return keyed.withColumn("kept", F.col("key") >= nth_largest(keyed, "key", share))


def nth_largest(rows: DataFrame, column: str, share: float, cells: int = 4096) -> float:
    """The smallest value among the highest ``share`` of the rows, exactly.

    Each pass counts the rows in equal cells and goes on in the cell that holds
    the value, until all that is left in it is one value.
    """
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    rank = round(share * n)
    if rank < 1:
        return float("inf")
    while low < high:
        step = (high - low) / cells
        cell = F.least(F.floor((F.col(column) - low) / step), F.lit(cells - 1))
        found = rows.where(F.col(column).between(low, high)).groupBy(cell.alias("cell")).agg(F.count("*"), F.min(column), F.max(column)).collect()
        for _, count, low, high in sorted(found, reverse=True):
            if rank <= count:
                break
            rank -= count
    return low


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its weight and whether it is kept; as large a share is kept as labels call good and not toxic."""
    labels = read_table(spark, folder, "labels")
    good = labels.where("quality = 1 and toxic = 0")
    return resample(read_table(spark, folder, "documents"), good, good.count() / max(1, labels.count()))
