"""Token ids of whole texts, with repeated chunks encoded once."""

from __future__ import annotations

import gc
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.common import read_table, text_bytes

#: A chunk ends where the hash of four bytes has this many zero bits: every 256 bytes on average.
CUT_BITS = 8
#: Bytes of chunks and of words whose ids a Python worker remembers.
CHUNK_BYTES, WORD_BYTES = 4 << 20, 6 << 20
#: Bytes of text that are cut into words at once.
STEP_BYTES = 1 << 20
#: What small letters would change: special tokens are told by case, and some marks join a small letter but not its capital. No mark is below U+0300 or in U+2000-203F.
CASED = re.compile(rb"<\||[A-Z](?!\xe2\x80)[\xcc-\xff]")
_encoders: dict[str, ChunkEncoder] = {}


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers chunks and words already seen.

    Chunk ends depend on the bytes before them alone, so a passage that several
    texts share falls into the same chunks in each. A chunk's ids cover its
    whole words; the word that a chunk end breaks is put together again from
    both sides, over as many chunks as it spans, and encoded whole. White space
    separates tokens for certain, so the joined ids are those of the whole text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._plain(["it's", "b", "c2 b it's"]) != [*self._plain(["it's", "b"]), b"".join(self._plain(["c2", "b", "it's"]))]:
            raise ValueError("this tokenizer keeps white space in its tokens; chunks can't be joined there")
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}
        self.words: dict[bytes, bytes] = {}
        self.held = [0, 0]

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        step = np.cumsum([len(t) for t in texts]) // STEP_BYTES
        at = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
        gc.disable()  # it would walk all remembered words again and again, and they hold no cycles
        try:
            return [ids for i, j in zip(at, at[1:]) for ids in self._encode(texts[i:j])]
        finally:
            gc.enable()

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        cut = [_chunks(t if CASED.search(t) else t.lower()) for t in texts]
        new = {c for chunks in cut for c in chunks} - self.chunks.keys()
        parts = {c: _edges(c) for c in new}
        broken = [_broken_words(chunks, parts, self.chunks) for chunks in cut]
        self._learn({w for _, core, _ in parts.values() for w in core or ()} | {w for words in broken for w in words})
        ids = self.words.__getitem__
        for c, (head, core, tail) in parts.items():
            self.chunks[c] = head, None if core is None else b"".join(map(ids, core)), tail
        out = []
        for chunks, words in zip(cut, broken):
            joined, words = [], iter(words)
            open_ = False
            for head, core, tail in map(self.chunks.__getitem__, chunks):
                open_ = open_ or head != b""
                if core is not None:
                    if open_:
                        joined.append(ids(next(words)))
                    joined.append(core)
                    open_ = tail != b""
            if open_:
                joined.append(ids(next(words)))
            out.append(b"".join(joined))
        self._forget(sum(map(len, new)))
        return out

    def _learn(self, words: set[bytes]) -> None:
        new = list(words - self.words.keys())
        for i in range(0, len(new), 10_000):
            part = new[i:i + 10_000]
            self.words.update(zip(part, self._plain([w.decode() for w in part])))
        self.held[1] += sum(map(len, new))

    def _forget(self, added: int) -> None:
        self.held[0] += added
        for k, (memo, most) in enumerate(((self.chunks, CHUNK_BYTES), (self.words, WORD_BYTES))):
            if self.held[k] > most:
                memo.clear()
                self.held[k] = 0

    def decode(self, ids: list[bytes]) -> list[str]:
        rows = [np.frombuffer(x, "<u4").tolist() for x in ids]
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode_batch(rows, skip_special_tokens=False)
        if not hasattr(self, "names"):
            self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        return [" ".join(map(self.names.__getitem__, x)) for x in rows]


def _chunks(text: bytes) -> list[bytes]:
    a = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(a) < 8:
        return [text] if text else []
    window = a[:-3] | a[1:-2] << 8 | a[2:-1] << 16 | a[3:] << 24
    ends = np.flatnonzero(window * np.uint32(2654435761) >> np.uint32(32 - CUT_BITS) == 0) + 4
    at = [0, *ends[ends < len(a)].tolist(), len(a)]
    return [text[i:j] for i, j in zip(at, at[1:])]


def _edges(chunk: bytes) -> tuple[bytes, list[bytes] | None, bytes]:
    """The broken word at the start, the whole words, the broken word at the end; all in the first if there is no space."""
    words = chunk.split()
    head = b"" if chunk[:1].isspace() else words.pop(0)
    if len(head) == len(chunk):
        return head, None, b""
    tail = b"" if chunk[-1:].isspace() else words.pop()
    return head, words, tail


def _broken_words(chunks: list[bytes], new: dict, known: dict) -> list[bytes]:
    """The words at chunk ends, put together."""
    words, open_ = [], []
    for c in chunks:
        head, core, tail = new.get(c) or known[c]
        open_.append(head)
        if core is not None:
            words.append(b"".join(open_))
            open_ = [tail]
    words.append(b"".join(open_))
    return [w for w in words if w]


def _encoder(tokenizer_json: str) -> ChunkEncoder:
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = ChunkEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def _tokenizer_json(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode(text: Column | str, tokenizer: str | None = None) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers; none for a null or empty text.

    ``tokenizer`` is the JSON file of a tokenizer that drops white space, by
    default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. It is read here and
    sent to the tasks.
    """
    spec = _tokenizer_json(tokenizer)

    @arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(spec).encode(text_bytes(texts)), pa.binary())

    return ids(text)


def decode(ids: Column | str, tokenizer: str | None = None) -> Column:
    """The text of ids made by :func:`encode`, special tokens included; empty for null."""
    spec = _tokenizer_json(tokenizer)

    @arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return pa.array(_encoder(spec).decode([x or b"" for x in rows.to_pylist()]), pa.string())

    return text(ids)


def round_trip(text: Column | str, tokenizer: str | None = None) -> Column:
    """``ids`` of each text as by :func:`encode`, and the ``text`` that :func:`decode` makes of them."""
    spec = _tokenizer_json(tokenizer)

    @arrow_udf("struct<ids:binary,text:string>")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(spec)
        ids = encoder.encode(text_bytes(texts))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.string())], ["ids", "text"])

    return both.asNondeterministic()(text)  # never computed twice for its two fields


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", round_trip("text").alias("found")).select("doc_id", "found.*")
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
