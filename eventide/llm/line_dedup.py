"""Drop lines that other documents already hold."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.common import read_table, text_bytes, with_columns

KEPT = "struct<text: string, n_lines: bigint, n_dropped: bigint>"


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with repeated lines dropped from their texts, plus ``n_lines`` and ``n_dropped``.

    Texts are split at newlines. A line's key is the line without ASCII white
    space at its ends and with A-Z lower-cased. A key of at least ``min_chars``
    code points that at least ``min_docs`` documents hold stays only in the
    document with the smallest id; other lines stay in place.

    Each document sends the hashes of its distinct keys to be counted and gets
    back those it may keep, so a line that every document holds costs one
    number per task and never gathers its documents in one place.

    A null text counts as one empty line and comes back empty. Rows with one id
    count as one holder and keep the same lines; a null id yields to any other.
    Columns named like a new one are replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = rows.select("id", F.explode(_line_keys(min_chars)("text")).alias("key"))
    holders = lines.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    kept = holders.select("id", "key")
    if min_docs > 2:
        few = holders.where(F.col("n") < min_docs).select("key")
        kept = kept.unionByName(lines.join(few, "key").select("id", "key"))
    kept = kept.groupBy(F.col("id").alias("holder")).agg(F.collect_list("key").alias("keys"))
    out = (rows.join(kept, F.col("id").eqNullSafe(F.col("holder")), "left")
           .select("row", _keep_lines(min_chars)("text", "keys").alias("new"))
           .select("row", F.col("new.text").alias(text_col), "new.n_lines", "new.n_dropped"))
    return with_columns(out, "row", [text_col, "n_lines", "n_dropped"])


def _keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """A hash for each line, None for lines too short to be compared."""
    out = []
    for line in text.split(b"\n"):
        key = line.strip().lower()  # of bytes: ASCII only
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long else None)
    return out


def _line_keys(min_chars: int):
    @arrow_udf("array<binary>")
    def keys(text: pa.Array) -> pa.Array:
        return pa.array([list(set(_keys(t, min_chars)) - {None}) for t in text_bytes(text)], pa.list_(pa.binary()))

    return keys


def _keep_lines(min_chars: int):
    @arrow_udf(KEPT)
    def keep(text: pa.Array, kept: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(text_bytes(text), kept):
            own = {None, *(own.as_py() or ())}
            lines = t.split(b"\n")
            left = [line for line, key in zip(lines, _keys(t, min_chars)) if key in own]
            out.append((b"\n".join(left).decode(), len(lines), len(lines) - len(left)))
        texts, n_lines, n_dropped = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    return keep


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the text that stays."""
    return dedup_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
