"""Scores against a plain byte model on small made-up texts."""

import random
import zlib
from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np

from eventide.llm import ppm


def plain(rows):
    train = [t.encode().lower() for i, t in rows if i is None or zlib.crc32(str(i).encode()) % 5 != 1]
    seen, words = defaultdict(Counter), Counter()
    for t in train:
        t = b"\xff" * 4 + t + b"\xff"
        for p in range(4, len(t)):
            for j in range(5):
                seen[t[p - j:p]][t[p]] += 1
    for t in train:
        words.update([*t.split(), b"\n"])
    total = sum(words.values()) + 0.5 * (len(words) + 1)

    def byte(context, s):
        out, gone = 0.0, set()
        for j in range(4, -1, -1):
            here = {k: c for k, c in seen[context[4 - j:]].items() if k not in gone}
            n, d = sum(here.values()), len(here)
            if s in here:
                return out + log10(here[s] / (n + d))
            if here:
                out += log10(d / (n + d))
            gone |= here.keys()
        return out - log10(256 - len(gone))

    for i, t in rows:
        b = t.encode().lower()
        tokens, framed = [*b.split(), b"\n"], b"\xff" * 4 + b + b"\xff"
        yield (str(i), len(tokens), sum(w in words for w in tokens), sum(log10((words[w] + 0.5) / total) for w in tokens),
               sum(byte(framed[p - 4:p], framed[p]) for p in range(4, len(framed))))


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 20_000)
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choices("abcÉdE\n", k=rng.randrange(1, 5))) for _ in range(rng.randrange(60)))) for i in range(120)]
    rows += [(200, ""), (201, None), (None, "ab cd"), (3, rows[3][1]), (202, "zq " * 20_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int").repartition(3)
    got = sorted(map(tuple, ppm.score(docs).select("id", "n_tokens", "n_known", "base_score", "score").collect()), key=str)
    want = sorted(((i, *r) for (i, _), (_, *r) in zip(rows, plain([(i, t or "") for i, t in rows]))), key=str)
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=lambda r: (str(r[0]), r[4])), sorted(want, key=lambda r: (str(r[0]), r[4]))):
        assert g[:3] == w[:3] and isclose(g[3], w[3], rel_tol=1e-9) and isclose(g[4], w[4], rel_tol=1e-9), (g, w)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    text = bytes(rng.choice([97, 98, 99, 100], 400).tolist())
    grams, _ = ppm.byte_grams([text])
    pairs = np.zeros((256, 256))
    np.add.at(pairs, (grams >> 8 & 255, grams & 255), 1)
    context = int.from_bytes(b"abca")
    same = grams[(grams >> 8 & 0xFFFF) == (context & 0xFFFF)]
    asked = np.concatenate([same, context << 8 | np.arange(256)])
    value = ppm.log_probabilities(asked, np.repeat([1, 0], [len(same), 256]), pairs)[len(same):]
    assert isclose((10**value).sum(), 1)


def test_empty_table(spark):
    assert ppm.score(spark.createDataFrame([], "doc_id long, text string")).collect() == []
