"""SimHash fingerprints and links against plain loops over small made-up rows."""

import random
import re

import numpy as np
import xxhash

from eventide.llm import simhash
from eventide.llm.components import connected_components


def closure(nodes, links):
    """Smallest reachable node of each."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def plain_fingerprint(text, k=3):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (3, None)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(80)]
    links += links[:30]
    rng.shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    real = [x for x in links if None not in x]
    want = closure({n for x in real for n in x}, real)
    assert got == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_bit_sliced_links_connect_what_is_near():
    rng = np.random.default_rng(5)
    for max_bits in (0, 1, 2, 3, 5):
        fps, starts = [], []
        for size in (1, 2, 3, 64, 65, 1, 200, 5):
            base = rng.integers(0, 1 << 63, dtype=np.uint64)
            group = []
            for _ in range(size):
                v = int(base)
                for b in rng.integers(0, 64, rng.integers(0, 4)):
                    v ^= 1 << int(b)
                group.append(v)
            fps += group
            starts += [True] + [False] * (size - 1)
        group = np.cumsum(starts)
        a, b = simhash.linked(np.array(fps, np.uint64), np.array(starts), max_bits)
        near = [(i, j) for i in range(len(fps)) for j in range(i) if group[i] == group[j] and (fps[i] ^ fps[j]).bit_count() <= max_bits]
        assert all((fps[i] ^ fps[j]).bit_count() <= max_bits and group[i] == group[j] for i, j in zip(a, b))
        assert len(a) < len(fps) and closure(range(len(fps)), list(zip(a, b))) == closure(range(len(fps)), near)


def test_documents_match_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that bands are split into blocks
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "One two", "one two three", "É é ﷽ ONE", "x" * 50_000]
    base = [f"w{rng.randrange(50)}" for _ in range(400)]
    for _ in range(120):
        words = list(base)
        words[rng.randrange(400)] = "changed"
        texts.append(" ".join(words))
    rows = [(i * 7 % 131, t) for i, t in enumerate(texts)] + [(2, texts[8]), (None, "one")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fp int")
    fps = [plain_fingerprint(t) for _, t in rows]
    low = closure(range(len(rows)), [(i, j) for i in range(len(rows)) for j in range(i) if (fps[i] ^ fps[j]).bit_count() <= 2])
    least = {}
    for (i, _), r in zip(rows, range(len(rows))):
        if i is not None:
            least[low[r]] = min(least.get(low[r], i), i)
    want = sorted((str(i), f, least[low[r]]) for r, ((i, _), f) in enumerate(zip(rows, fps)))
    got = simhash.near_duplicates(docs).collect()
    assert sorted((str(r.id), r.fp % (1 << 64), r.component) for r in got) == want
    assert len({c for *_, c in want}) > 3
    left = simhash.representatives(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {c for *_, c in want} | {None}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
