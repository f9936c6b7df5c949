"""Text statistics against plain loops, and learned rules on held-out rows. All texts are made up for the test."""

import random
import re

from eventide.llm.quality_rules import COUNTS, good_documents, judge, learn_rules, with_statistics

SPACES = "\x20\x09-\x0d"


def plain(text):
    text = text or ""
    words = re.findall(f"[^{SPACES}]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = {}, set()
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    for at in seen.values():
        if len(at) > 1:
            covered |= {p for i in at for p in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACES}]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def rows(n=600):
    rng = random.Random(4)
    out = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgé", k=rng.randrange(2, 9))) for _ in range(rng.randrange(30, 120))]
        bad = i % 4 == 0
        if bad:
            words = [w + rng.choice(("***", "$$$")) for w in words] if i % 8 else [w.upper() + "!!" for w in words]
        out.append((i, "".join(w + rng.choice("  \n") for w in words), int(not bad)))
    return out


def test_counts(spark):
    passage = "one two three four five six seven eight nine "
    texts = [None, "", " \n\t", "a", passage * 2, passage + "x " + passage, "w " * 9, "w " * 20_000, "a b\na b\n\n\na b \r\n", "é\xa0# *\x0b|<\x1f>"]
    texts += [passage[:-5] + passage, "\n".join([passage] * 5)] + [t for _, t, _ in rows(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    out = with_statistics(docs)
    assert out.columns[:3] == docs.columns
    for r in out.collect():
        assert tuple(r[c] for c in COUNTS) == plain(texts[r.doc_id]), texts[r.doc_id][:60]


def test_rules_hold_for_unseen_rows(spark):
    data = rows()
    docs = spark.createDataFrame([(i, t, "s", False) for i, t, _ in data] + [(None, None, "s", True)] + [(0, data[0][1], "s", True)],
                                 "doc_id long, text string, source string, kept boolean")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in data if i % 3] + [(1, None, 0), (None, 0, 0)], "doc_id long, quality int, toxic int")
    out = judge(docs, labels).collect()
    assert len(out) == len(data) + 2
    right = [r.kept == bool(data[r.doc_id][2]) for r in out if r.doc_id is not None and r.doc_id % 3 == 0]
    assert sum(right) >= 0.95 * len(right)
    good = good_documents(docs, labels)
    assert good.columns == docs.columns and good.count() == sum(r.kept for r in out)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "w" + " w2 x" * 5), (2, " ".join(map(str, range(50))))], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.kept for r in judge(docs, none).collect()} == {1: False, 2: True}
    assert judge(docs.limit(0), none).collect() == []
    assert learn_rules(with_statistics(docs).selectExpr("*", "false as bad")) == []
