"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.common import cut, key_starts, read_table, text_bytes, whole_groups
from eventide.llm.components import connected_components

SEED = 42
ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
#: Fingerprints of one band that are compared in one task; larger bands are split.
BLOCK = 4096
#: Pairs of a fingerprint and a 64-lane word that are compared at once.
STEP = 1 << 16


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)`` of every row: the 64-bit SimHash of its ``shingle``-word sequences, repeats included.

    Words are split at ASCII white space and A-Z lower-cased. A text with fewer
    words has one shingle; one without words, or null, has fingerprint zero.
    """
    @arrow_udf("bigint")
    def fingerprint(text: pa.Array) -> pa.Array:
        return pa.array([_simhash(t, shingle) for t in text_bytes(text)], pa.int64())

    return docs.select(F.col(id_col).alias("id"), fingerprint(text_col).alias("fp"))


def _simhash(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # of bytes: ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(starts))
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fp, component)`` of every row; fingerprints link at ``max_bits`` or fewer differing bits.

    ``component`` is the smallest id that links reach, the row's own included.

    Equal fingerprints are one node from the start. Of ``max_bits + 2`` bit
    bands, two linked fingerprints share two at least, so candidates meet in
    the bands' pairs, where :func:`linked` compares them and passes on only as
    many links as connect them. Bands held by many fingerprints are dealt out
    as pairs of blocks.

    Rows with a null id stay, in the component of their fingerprint; a
    component of null ids alone has a null number.
    """
    marks = cut(fingerprints(docs, shingle, id_col, text_col))
    nodes = cut(marks.groupBy("fp").agg(F.min("id").alias("node")))
    roots = connected_components(_links(nodes.where("node is not null"), max_bits))
    found = cut(nodes.join(roots, "node", "left").select("fp", F.coalesce("component", "node").alias("component")))
    return marks.join(found, "fp").select("id", "fp", "component")


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    bands = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [int(np.array(x | y, np.uint64).view(np.int64)) for x, y in combinations(bands, 2)]
    keyed = nodes.select("node", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])
                                                    ).alias("band", "key"))
    large = keyed.groupBy("band", "key").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    dealt = (keyed.join(large, ["band", "key"], "left").withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("fp"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "fp"))
    by = ["band", "key", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, by):
            a, b = linked(table.column("fp").to_numpy().view(np.uint64), key_starts(table, by), max_bits)
            node = table.column("node").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    kind = nodes.schema["node"].dataType.simpleString()
    return dealt.repartition(*by).sortWithinPartitions(*by).mapInArrow(compare, f"a {kind}, b {kind}")


def linked(fps: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that connect all fingerprints of a group at ``max_bits`` or fewer differing bits.

    ``starts`` is true at each group's first row. The groups' bits are stored
    as 64 planes with a lane for each fingerprint. A fingerprint is compared
    with 64 lanes at once: the differing lanes of each plane are added to
    bitwise counters, and a word whose lanes all exceed the distance is left.
    """
    first = np.flatnonzero(starts)
    size = np.diff(np.append(first, len(fps)))
    rows = np.flatnonzero(np.repeat(size > 1, size))
    if not len(rows):
        return rows, rows
    size = size[size > 1]
    words = -(-size // 64)
    word0 = np.concatenate([[0], np.cumsum(words)[:-1]])
    rank = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
    lane = np.repeat(word0 * 64, size) + rank
    row_at = np.full(words.sum() * 64, -1)
    row_at[lane] = rows
    bits = np.zeros((len(row_at), 8), np.uint8)
    bits[lane] = fps[rows].view(np.uint8).reshape(-1, 8)
    planes = np.ascontiguousarray(np.packbits(np.unpackbits(bits, axis=1, bitorder="little").T, axis=1, bitorder="little")).view(np.uint64)
    used = np.packbits(row_at >= 0, bitorder="little").view(np.uint64)

    later = np.repeat(word0 + words, size) - lane // 64  # words from its own to the group's last
    root, links = np.arange(len(fps)), []
    ends = np.cumsum(later)
    for i in range(0, ends[-1], STEP):
        at = np.arange(i, min(i + STEP, ends[-1]))
        q = np.searchsorted(ends, at, side="right")
        w = lane[q] // 64 + at - (ends[q] - later[q])
        own = w == lane[q] // 64
        open_ = used[w] & np.where(own, (ALL << (lane[q] % 64).astype(np.uint64)) << np.uint64(1), ALL)
        q, w, near = _near(fps[rows[q]], w, q, open_, planes, max_bits)
        hit, other = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        links += _join(root, rows[q[hit]], row_at[w[hit] * 64 + other])
    a, b = (np.concatenate(x) for x in zip(*links)) if links else (rows[:0], rows[:0])
    return a, b


def _near(value, word, query, lanes, planes, max_bits):
    """Of the (value, word) pairs those with a lane within ``max_bits``, and these lanes."""
    counts = [np.zeros(len(value), np.uint64) for _ in range((max_bits + 1).bit_length())]
    for bit in range(0, 64, 2):
        x, y = (planes[b][word] ^ (np.uint64(0) - ((value >> np.uint64(b)) & np.uint64(1))) for b in (bit, bit + 1))
        both = counts[0] ^ x  # carry-save: three bits become a sum and a carry
        carry = (counts[0] & x) | (both & y)
        counts[0] = both ^ y
        for k in range(1, len(counts)):
            counts[k], carry = counts[k] ^ carry, counts[k] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            over, same = np.zeros_like(lanes), np.full_like(lanes, ALL)
            for k in reversed(range(len(counts))):
                if max_bits >> k & 1:
                    same = same & counts[k]
                else:
                    over, same = over | (same & counts[k]), same & ~counts[k]
            lanes = lanes & ~over
            left = np.flatnonzero(lanes)
            value, word, query, lanes = value[left], word[left], query[left], lanes[left]
            counts = [c[left] for c in counts]
    return query, word, lanes


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Merge the sets of linked rows in ``root``; the links that did so."""
    made = []
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        high, pick = np.unique(np.maximum(x, y), return_index=True)
        root[high] = np.minimum(x, y)[pick]
        made.append((a[pick], b[pick]))
        while not np.array_equal(up := root[root], root):
            root[:] = up
    return made


def representatives(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate component, that with the smallest id.

    Rows with a null id stay, as do all rows of an id that stays.
    """
    gone = near_duplicates(docs, shingle, max_bits, id_col).where("id != component").select(F.col("id").alias(id_col))
    return docs.join(gone.distinct(), id_col, "left_anti").select(docs.columns)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hex and the smallest document it is linked with."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
