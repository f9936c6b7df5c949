"""Chunked encoding against the tokenizer on whole texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    rng = random.Random(2)
    letters = "aab  cdeE'stÉéß́  漢字🙂0123.,!?<|>\n\t\r\x1c한글ΣςİK"
    odd = ["".join(rng.choices(letters, k=rng.randrange(1, 3000))) for _ in range(60)]
    shared = "a passage that many texts share, word for word. " * 40
    return odd + [shared + x[:50] for x in odd] + [
        None, "", " ", "word", "nospace" * 30_000, "<|startoftext|>Hello<|ENDOFTEXT|> <|endoftext|>", "it's DON'T we'll", "0" * 5000, "\x00 a\x00b",
        "T\u0308 a", "H\u0331", "xJ\u030c", "W\u030a b", "Y\u030a", "T\u0323\u0308", "T\u0591\u0308", "L\u2019\u00e9t\u00e9", "\u00dcBER GR\u00d6SSE"]


def test_ids_and_text_equal_those_of_whole_texts(spark):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2).select("doc_id", bpe.encode("text").alias("ids"), bpe.round_trip("text").alias("found"))
    for r in docs.select("doc_id", "ids", "found", bpe.decode("ids").alias("back")).collect():
        want = tokenizer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want, rows[r.doc_id][1][:80]
        assert r.back == r.found.text == tokenizer.decode(want, skip_special_tokens=False) and r.found.ids == r.ids


def test_forgetting_changes_nothing(monkeypatch):
    for limit in ("CHUNK_BYTES", "WORD_BYTES", "STEP_BYTES"):
        monkeypatch.setattr(bpe, limit, 4000)
    coder, rows = bpe.ChunkEncoder(open(PATH, encoding="utf-8").read()), [(t or "").encode() for t in texts()]
    assert [coder.encode([t])[0] for t in rows] == coder.encode(rows)


def test_refuses_tokenizers_that_keep_white_space():
    with pytest.raises(ValueError, match="white space"):
        bpe.ChunkEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())
