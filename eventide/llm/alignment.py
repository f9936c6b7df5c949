"""Alignment of two tokenizers' tokens over the same bytes, and how often each pair of ids meets in a corpus."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.common import cut, read_table, with_columns

#: Token ends of both tokenizers that are merged at once.
PIECE = 1 << 16
#: Bytes of text that are encoded at once.
STEP_BYTES = 1 << 20
#: Links, and documents, of a block, whose pairs are counted together.
BLOCK_LINKS, BLOCK_DOCS = 1 << 20, 1 << 16
#: How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,links:binary>"
_pairs: dict[tuple[str, bytes], TokenizerPair] = {}


def _byte_tokens(tokenizer_json: str) -> dict[bytes, int]:
    """Bytes of each entry of a byte-level vocabulary; entries write printable Latin-1 characters as such and other bytes from U+0100 on."""
    spec = json.loads(tokenizer_json)
    cutter = spec["pre_tokenizer"] or {}
    if cutter.get("type") != "ByteLevel" or cutter.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError("the first tokenizer must be a plain byte-level one")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}


class TokenizerPair:
    """Encodes texts with a byte-level vocabulary (A) and a SentencePiece model (B) and lays the tokens side by side."""

    def __init__(self, a_json: str, b_model: bytes):
        import sentencepiece
        import tiktoken

        ranks = _byte_tokens(a_json)
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_size, self.b_size = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both for the text after a space; none if either changes its bytes."""
        if not text:
            return [], []
        a, b, whole = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1), (" " + text).encode()
        same = b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """The fields of ``ALIGNED`` for each text."""
        step = np.cumsum([len(t or "") for t in texts]) // STEP_BYTES
        at = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
        parts = [self._align(texts[i:j]) for i, j in zip(at, at[1:])]
        return pa.concat_arrays(parts)

    def _align(self, texts: list[str | None]) -> pa.StructArray:
        rows = [self.tokens(t) for t in texts]
        (a, n_a), (b, n_b) = ((np.array([i for r in rows for i in r[k]], np.int64), np.array([len(r[k]) for r in rows])) for k in (0, 1))
        # The tokens of all texts follow each other; each text's end is an end of both.
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        links, common = merge_ends(a, a_ends, b, b_ends)
        ends = np.append(0, a_ends)[np.cumsum(n_a)]
        closed = np.searchsorted(common, ends, side="right")
        n_groups = np.diff(closed, prepend=0)
        n_links = n_a + n_b - n_groups
        last = np.zeros(len(common), bool)
        last[closed[n_groups > 0] - 1] = True
        text, size = write_groups(a, np.searchsorted(a_ends, common, side="right"), b, np.searchsorted(b_ends, common, side="right"), last)
        columns = [*(pa.array(n.astype(np.int64)) for n in (n_a, n_b, n_groups, n_links)),
                   _sliced(pa.string(), text, np.append(0, np.cumsum(size))[closed]), _sliced(pa.binary(), links, np.cumsum(n_links) * 8)]
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def _sliced(kind: pa.DataType, data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One value for each end, from the end before it."""
    return pa.Array.from_buffers(kind, len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)])


def diagonal_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> np.ndarray:
    """Where to cut two ascending lists so that every part has ``piece`` entries of both together, in merged order.

    A binary search on each diagonal finds how many entries of ``a`` come among
    the first ones, all diagonals at once. Equal entries are kept together.
    """
    d = np.arange(piece, len(a) + len(b), piece)
    low, high = np.maximum(0, d - len(b)), np.minimum(d, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        before = np.zeros(len(d), bool)
        before[open_] = a[middle[open_]] <= b[(d - middle - 1)[open_]]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, d - low
    tied = (i > 0) & (j < len(b))
    tied[tied] = a[i[tied] - 1] == b[j[tied]]
    return np.array([[0, *i, len(a)], [0, *(j + tied), len(b)]]).T


def merge_ends(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ids whose tokens overlap, each as A's id times 2^32 plus B's, and the ends that both have.

    Up to each end of either side, one token of A and one of B lie over each
    other, so each distinct end gives one pair. Pieces of the merge need only
    their own ends, and the token that goes on after them.
    """
    cuts = diagonal_cuts(a_ends, b_ends, piece)
    links, common = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for (i, j), (k, l) in zip(cuts, cuts[1:]):
        ends = np.concatenate([a_ends[i:k], b_ends[j:l]])
        ends.sort(kind="stable")
        twice = np.append(False, ends[1:] == ends[:-1]) if len(ends) else np.zeros(0, bool)
        common.append(ends[twice])
        ends = ends[~twice]
        over_a, over_b = i + np.searchsorted(a_ends[i:k], ends), j + np.searchsorted(b_ends[j:l], ends)
        links.append(a[over_a] << 32 | b[over_b])
    return np.concatenate(links), np.concatenate(common)


def write_groups(a: np.ndarray, a_to: np.ndarray, b: np.ndarray, b_to: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2`` in ASCII for groups that end before token ``a_to`` and ``b_to``, and each group's length.

    Pieces of the merge may end inside a group; here their tokens are put
    together again, some whole groups at a time. No semicolon follows a
    ``last`` group.
    """
    step = (a_to + b_to) // PIECE
    at = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(last)]
    parts = []
    for i, j in zip(at, at[1:]):
        start = (a_to[i - 1], b_to[i - 1]) if i else (0, 0)
        parts.append(_written(a[start[0]:a_to[j - 1]] if j else a, a_to[i:j] - start[0], b[start[1]:b_to[j - 1]] if j else b, b_to[i:j] - start[1], last[i:j]))
    text, size = zip(*parts)
    return np.concatenate(text), np.concatenate(size)


def _written(a: np.ndarray, a_to: np.ndarray, b: np.ndarray, b_to: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n_a, n_b = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
    # In a group, all of A's tokens come before B's.
    ids = np.empty(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + np.repeat(b_to - n_b, n_a)] = a
    ids[np.arange(len(b)) + np.repeat(a_to, n_b)] = b
    after = np.full(len(ids), ord(","), np.uint8)
    after[a_to + b_to - n_b - 1] = ord("|")
    after[a_to + b_to - 1] = np.where(last, 0, ord(";"))
    digits = 1 + sum((ids >= 10 ** k).astype(np.int64) for k in range(1, 10))
    ends = np.cumsum(digits + (after > 0))
    text = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    place = ends - (after > 0)
    text[place[after > 0]] = after[after > 0]
    left = ids.copy()
    for k in range(1, int(digits.max(initial=0)) + 1):
        here = digits >= k
        text[place[here] - k] = left[here] % 10 + 48
        left //= 10
    return text, np.diff(ends[a_to + b_to - 1], prepend=0)


def _pair(a_json: str, b_model: bytes) -> TokenizerPair:
    if (a_json, b_model) not in _pairs:
        _pairs.clear()
        _pairs[a_json, b_model] = TokenizerPair(a_json, b_model)
    return _pairs[a_json, b_model]


def align(text: Column | str, a: str | None = None, b: str | None = None) -> Column:
    """How the tokens of two tokenizers lie over each other in a space followed by the text.

    ``a`` is the JSON file of a byte-level tokenizer, ``b`` a SentencePiece
    model that adds the space itself; by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``. Both are read here and sent
    to the tasks. Special tokens' strings are plain text.

    Gives the numbers of tokens, ``groups`` (tokens between two ends that both
    have, as ``a1,a2|b1;a3|b2,b3``) and ``links`` (all overlapping pairs, in
    order, as 64-bit little-endian integers: A's id times 2^32 plus B's). Null
    and empty texts have no tokens, nor have texts that a tokenizer changes.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        a_json = f.read()
    with open(b or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        b_model = f.read()

    @arrow_udf(ALIGNED)
    def both(texts: pa.Array) -> pa.Array:
        return _pair(a_json, b_model).align(texts.to_pylist())

    return both.asNondeterministic()(text)  # never computed twice for two of its fields


def _blocks(batches):
    """Packs rows into blocks, each with its distinct pairs, in how many rows each pair is, and which rows it links how often."""
    held, size, number, first = [], 0, 0, TaskContext.get().partitionId() << 32
    for b in batches:
        for i in range(0, b.num_rows, 1024):
            part = b.slice(i, 1024)
            held.append(part)
            size += pc.sum(pc.binary_length(part.column("links"))).as_py() or 0
            if size >= BLOCK_LINKS * 8 or sum(p.num_rows for p in held) > BLOCK_DOCS - 1024:
                yield _block(held, first + number)
                held, size, number = [], 0, number + 1
    if held:
        yield _block(held, first + number)


def _block(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks()
    links = [x or b"" for x in table.column("links").to_pylist()]
    pair = np.frombuffer(b"".join(links), "<i8")
    doc = np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])
    order = np.argsort(pair, kind="stable")
    pair, doc = pair[order], doc[order]
    new = np.append(True, pair[1:] != pair[:-1])[:len(pair)]
    at = np.flatnonzero(new)
    fresh = new | np.append(True, doc[1:] != doc[:-1])[:len(pair)]
    docs = np.add.reduceat(fresh.astype(np.int64), at) if len(at) else at
    times = np.diff(np.append(at, len(pair)))
    one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    rows = table.column("row").combine_chunks()
    rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), one(rows), one(pa.array(pair[at])), one(pa.array(docs)), pa.array([times.astype("<u4").tobytes()]), pa.array([doc.astype("<u2").tobytes()])],
        ["block", "rows", "pairs", "docs", "times", "linked"])


def _summed(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Each row of a block with the sum of its links' counts and the number of those that are the best of their A id."""
    rows = block.column("rows").combine_chunks()
    rows = (rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows).flatten()
    times, linked = (np.frombuffer(block.column(c)[0].as_py(), kind) for c, kind in (("times", "<u4"), ("linked", "<u2")))
    order = np.argsort(counts.column("pair").to_numpy())
    total = [np.bincount(linked, np.repeat(counts.column(c).to_numpy()[order].astype(float), times), len(rows)).astype(np.int64) for c in ("best", "n")]
    return pa.table([rows, *map(pa.array, total)], ["row", "n_best", "count_sum"])


def count_links(rows: DataFrame, links_col: str = "links") -> DataFrame:
    """``rows`` without ``links_col``, but with ``n_best`` and ``count_sum``.

    A pair's count is the number of rows in the whole table that link it, once
    a row. ``count_sum`` adds up the counts of a row's links; ``n_best`` is how
    many of these pairs no other pair of the same A id outnumbers. Rows without
    links get zeros. Columns named like a new one are replaced.

    Rows are packed into blocks. Each sends its distinct pairs once, to be
    added up and to be answered, so that a pair that every text has moves once
    a block and not once a row.
    """
    packed = rows.select(F.struct(*[c for c in rows.columns if c != links_col]).alias("row"), F.col(links_col).alias("links"))
    kind = packed.schema["row"].dataType.simpleString()
    blocks = cut(packed.mapInArrow(_blocks, f"block bigint, rows array<{kind}>, pairs array<bigint>, docs array<bigint>, times binary, linked binary"))
    asked = blocks.select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("docs").alias("docs"))))
    a_id = Window.partitionBy(F.shiftright("pair", 32))
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("best", (F.col("n") == F.max("n").over(a_id)).cast("int"))
    answers = asked.select(F.col("block").alias("of"), "pair").join(counts.hint("merge"), "pair")
    out = (blocks.select("block", "rows", "times", "linked").groupBy("block").cogroup(answers.groupBy("of"))
           .applyInArrow(_summed, f"row {kind}, n_best bigint, count_sum bigint"))
    return with_columns(out, "row", ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how the tokens of a byte-level and a SentencePiece vocabulary overlap, and how common these pairs are."""
    docs = read_table(spark, folder, "documents").select("doc_id", align("text").alias("found")).select("doc_id", "found.*")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return count_links(docs.withColumn("groups_sha256", digest).drop("groups"))
