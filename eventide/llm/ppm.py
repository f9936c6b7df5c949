"""Language-model scores of documents by prediction by partial matching over bytes."""

from __future__ import annotations

from math import log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import cut, read_table, stored, text_bytes

#: Bytes of context, and the byte that stands around each text.
ORDER, EDGE = 4, b"\xff"
#: Bytes of text that are scored together, with their part of the model.
BLOCK_BYTES = 24 << 20
STEP_BYTES = 1 << 20
END = xxhash.xxh64_intdigest(b"\n") - (1 << 63)
PART = "block int, kind int, code bigint, n bigint"
SCORES = "id {}, held_out boolean, n_tokens bigint, n_known bigint, words double, score double"


def _steps(texts: list[bytes]):
    step = np.cumsum([len(t) for t in texts]) // STEP_BYTES
    at = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
    return [(i, j) for i, j in zip(at, at[1:]) if j > i]


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and the end of each text with its context, as one integer; where each text starts."""
    a = np.frombuffer(b"".join(EDGE * ORDER + t + EDGE for t in texts), np.uint8)
    size = np.array([len(t) + 1 for t in texts])
    code = np.zeros(len(a) - ORDER, np.int64)
    for i in range(ORDER + 1):
        code = code << 8 | a[i:len(a) - ORDER + i]
    starts = np.cumsum(size) - size
    return code[np.arange(size.sum()) + np.repeat(np.arange(len(texts)) * ORDER, size)], starts


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, then one for the end of the text; where each text starts."""
    digest, codes, size = xxhash.xxh64_intdigest, [], []
    for t in texts:
        words = t.split()
        codes += map(digest, words)
        codes.append(END + (1 << 63))
        size.append(len(words) + 1)
    return (np.array(codes, np.uint64) - np.uint64(1 << 63)).view(np.int64), np.cumsum(size) - size


def _counted(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    code, at = np.unique(np.concatenate(codes), return_inverse=True)
    return code, np.bincount(at, np.concatenate(counts), len(code)).astype(np.int64)


def _parts(texts: list[bytes], held: np.ndarray, block: int) -> list[pa.RecordBatch]:
    """Distinct codes of both kinds, with how often the texts that are not held out have them."""
    out = []
    for kind, read in enumerate((byte_grams, word_codes)):
        found = []
        for i, j in _steps(texts):
            code, starts = read(texts[i:j])
            learned = np.repeat(~held[i:j], np.diff(np.append(starts, len(code))))
            found.append(_counted([code], [learned]))
        if found:
            code, n = _counted(*zip(*found)) if len(found) > 1 else found[0]
            out.append(pa.RecordBatch.from_arrays([pa.array(np.full(len(code), x, np.int32)) for x in (block, kind)] + [pa.array(code), pa.array(n)],
                                                  ["block", "kind", "code", "n"]))
    return out


def _lowered(texts: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [t.lower() for t in text_bytes(texts)]


def _wanted(table: pa.Table) -> pa.Table:
    block = table.column("block")[0].as_py()
    return pa.Table.from_batches(_parts(_lowered(table.column("text")), table.column("held_out").to_numpy(), block))


def log_probabilities(code: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each byte after its context, for all codes that share the last two context bytes.

    ``n`` counts the codes in training texts, ``pairs[a, b]`` byte b after a. A
    context gives a byte seen c times c / (n + d), with n bytes seen in all and
    d distinct ones, and an escape to the next shorter context d / (n + d).
    Bytes that the longer context has seen are excluded there. What no context
    has seen is shared out evenly.
    """
    symbol, last = code & 255, code >> 8 & 255
    single = pairs.sum(0)
    seen, total, kinds, excluded = {}, {}, {}, {}
    for j in range(ORDER, 1, -1):
        key, first, at = np.unique(code & ((1 << 8 * (j + 1)) - 1), return_index=True, return_inverse=True)
        count = np.bincount(at, n)
        context, to = np.unique(key >> 8, return_inverse=True)
        seen[j], total[j], kinds[j] = count[at], np.bincount(to, count)[to][at], np.bincount(to, count > 0)[to][at]
        excluded[j - 1] = (first, at, to, count > 0)
    seen[1], total[1], kinds[1] = pairs[last, symbol], pairs.sum(1)[last], (pairs > 0).sum(1)[last]
    seen[0], total[0], kinds[0] = single[symbol], np.full(len(code), single.sum()), np.full(len(code), (single > 0).sum())
    out, open_ = np.zeros(len(code)), np.ones(len(code), bool)
    for j in range(ORDER, -1, -1):
        left, more = total[j].astype(float), kinds[j].astype(float)
        if j < ORDER:
            if j:
                first, at, to, has = excluded[j]
                gone = np.bincount(to, seen[j][first] * has)[to][at]
            else:
                gone = ((pairs > 0) @ single)[last]
            left, more = left - gone, more - kinds[j + 1]
        hit = open_ & (seen[j] > 0)
        out[hit] += np.log10(seen[j][hit] / (left + more)[hit])
        open_ &= ~hit
        escape = open_ & (left > 0)
        out[escape] += np.log10(more[escape] / (left + more)[escape])
    return out - open_ * log10(max(1, 256 - (single > 0).sum()))


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` of every row.

    The model learns from texts with A-Z lower-cased whose crc32 of the id,
    modulo 5, is not 1; the others are held out. ``score`` is the log10
    probability of the text's bytes and its end; ``base_score`` that of its
    words and end by smoothed word counts. A null text counts as empty; rows
    with a null id are learned from.

    The counts grow with the corpus and never meet in one place: texts are
    dealt into blocks by id and text. Each block lists the codes of its texts
    with its own training counts, these are added up to the model, and the
    block gets the entries that it listed by a join.
    """
    held = F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 1, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held.alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    # Far more partitions than blocks, so that few blocks share a task.
    placed = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")).repartition(4 * blocks, "block")
    asked = stored(placed.groupBy("block").applyInArrow(_wanted, PART), "text-codes")
    counts = cut(asked.groupBy("kind", "code").agg(F.sum("n").alias("n")))
    words = counts.where("kind = 1 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pairs = np.zeros((256, 256))
    for code, n in counts.where("kind = 0").groupBy(F.col("code").bitwiseAND(F.lit(0xFFFF))).agg(F.sum("n")).collect():
        pairs[code >> 8, code & 255] = n

    def solve(table: pa.Table) -> pa.Table:
        code = table.column("code").to_numpy()
        value = log_probabilities(code, table.column("n").to_numpy(), pairs)
        return pa.table({"kind": pa.array(np.zeros(len(code), np.int32)), "code": code, "value": value})

    grams = (counts.where("kind = 0").groupBy(F.shiftright("code", 8).bitwiseAND(F.lit(0xFFFF)).alias("context"))
             .applyInArrow(solve, "kind int, code bigint, value double"))
    model = grams.unionByName(counts.where("kind = 1 and n > 0").select("kind", "code", F.col("n").cast("double").alias("value")))

    answers = asked.drop("n").join(model, ["kind", "code"])
    found = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scored, SCORES.format(docs.schema[id_col].dataType.simpleString()))
    norm = log10(words[0] + 0.5 * (words[1] + 1))
    return found.select("id", "held_out", "n_tokens", "n_known", F.lit(words[0]).cast("long").alias("train_tokens"),
                        (F.col("words") - F.col("n_tokens") * norm).alias("base_score"), "score")


def _scored(rows: pa.Table, model: pa.Table) -> pa.Table:
    texts, parts = _lowered(rows.column("text")), []
    kind, code, value = (model.column(c).to_numpy() for c in ("kind", "code", "value"))
    order = np.lexsort((code, kind))
    split = np.searchsorted(kind[order], 1)
    known = [(code[o], value[o]) for o in (order[:split], order[split:])]
    for i, j in _steps(texts):
        grams, at = byte_grams(texts[i:j])
        score = np.add.reduceat(known[0][1][np.searchsorted(known[0][0], grams)], at)
        words, at = word_codes(texts[i:j])
        place = np.minimum(np.searchsorted(known[1][0], words), max(0, len(known[1][0]) - 1))
        count = np.where(known[1][0][place] == words, known[1][1][place], 0) if len(known[1][0]) else np.zeros(len(words))
        parts.append((np.diff(np.append(at, len(words))), np.add.reduceat((count > 0).astype(np.int64), at), np.add.reduceat(np.log10(count + 0.5), at), score))
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * 4
    return pa.table([rows.column("id"), rows.column("held_out"), *map(pa.array, columns)], ["id", "held_out", "n_tokens", "n_known", "words", "score"])


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability by the byte model and by word counts."""
    return score(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
