"""Token alignment against a plain loop over bytes, with the tokenizers' own libraries."""

import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer, decoders

from eventide.llm.alignment import align, count_links, diagonal_cuts, merge_ends

# Made up; some hold what could pass for special tokens.
TEXTS = ["Hello there, general text.", "", None, "naïve café 北京 \U0001F600 don't", "<|endoftext|> <s> a </s><unk>", "x▁y", " ", "a\r\n\n  b\t", "0123456789 " * 40,
         "Hello there, general text.", "the the the", "w" * 3000 + " end", "Ünïcödé ﬁn ½"]


def plain(texts):
    """Per text: tokens of both, groups, and all overlapping pairs."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    names = {v: k for k, v in first.get_vocab().items()}
    char = {c: i for i in range(256) for c in [_char(i)]}
    out = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [second.id_to_piece(i) for i in b]
        a_bytes = [bytes(char[c] for c in names[i]) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            out.append(([], [], "", Counter()))
            continue
        over_a, over_b = ([k for k, x in enumerate(part) for _ in x] for part in (a_bytes, b_bytes))
        links = Counter((a[i], b[j]) for i, j in set(zip(over_a, over_b)))
        groups, i, j = [], 0, 0
        for at in range(1, len(whole) + 1):
            if at == len(whole) or (over_a[at] != over_a[at - 1] and over_b[at] != over_b[at - 1]):
                k, l = over_a[at - 1] + 1, over_b[at - 1] + 1
                groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:l])))
                i, j = k, l
        out.append((a, b, ";".join(groups), links))
    return out


def _char(byte):
    """How a byte-level vocabulary writes a byte, asked of the library itself."""
    from tokenizers.pre_tokenizers import ByteLevel
    if not hasattr(_char, "table"):
        others = iter(range(256, 512))
        letters = set(ByteLevel.alphabet())
        _char.table = [chr(i) if chr(i) in letters else chr(next(others)) for i in range(256)]
        assert set(_char.table) == letters and decoders.ByteLevel().decode([_char.table[32]]) == " "
    return _char.table[byte]


def test_equals_plain_loop(spark):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_best int").repartition(3)
    found = docs.select("doc_id", "n_best", align("text").alias("x")).select("doc_id", "n_best", "x.*")
    got = {r.doc_id: r for r in count_links(found).collect()}
    want = plain(TEXTS)
    holders = Counter(p for *_, links in want for p in links)
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    assert len(got) == len(TEXTS)
    assert not want[TEXTS.index("x▁y")][0] and want[4][0]
    for i, (a, b, groups, links) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (len(a), len(b), groups, groups.count("|"))
        assert r.n_links == links.total() and r.count_sum == sum(holders[p] * n for p, n in links.items())
        assert r.n_best == sum(n for p, n in links.items() if holders[p] == best[p[0]])


def test_pieces_do_not_matter():
    random = np.random.default_rng(5)
    for n in (0, 1, 7, 400):
        a_ends, b_ends = np.cumsum(random.integers(1, 4, n)), np.cumsum(random.integers(1, 6, n))
        end = max(a_ends.max(initial=0), b_ends.max(initial=0)) + 1
        a_ends, b_ends = (np.append(e, end)[:n + 1] if n else e for e in (a_ends, b_ends))
        a, b = random.integers(0, 99, (2, len(a_ends)))
        whole = merge_ends(a, a_ends, b, b_ends, 1 << 20)
        for piece in (1, 2, 13):
            assert all(np.array_equal(x, y) for x, y in zip(whole, merge_ends(a, a_ends, b, b_ends, piece)))
            assert (np.diff(diagonal_cuts(a_ends, b_ends, piece).sum(1)) <= piece + 1).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(docs.select("doc_id", align("text").alias("x")).select("doc_id", "x.*")).collect() == []
