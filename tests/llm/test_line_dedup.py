"""Line deduplication against a plain loop over small made-up texts."""

import re
from collections import defaultdict

from eventide.llm.line_dedup import dedup_lines

WIDE = "This line is held by many documents"
TEXTS = [
    (3, f"own text of three\n{WIDE}\nshort\n{WIDE.upper()}"), (1, f"  {WIDE.lower()}\t\nshort\nfirst of all its kind\nfirst of all its kind"),
    (2, f"{WIDE}\r\nfirst of all its kind\nÉÉÉÉÉÉÉÉÉÉ"), (5, None), (4, ""), (6, "\n\n"), (7, "éééééééééé\nÉÉÉÉÉÉÉÉÉÉ"),
    (7, "éééééééééé\nÉÉÉÉÉÉÉÉÉÉ"), (None, f"{WIDE}\nheld by the row without an id"), (9, "nine char\n" * 3), (10, "nine char\n" + "x" * 200_000),
]


def plain(rows, min_docs=2):
    spaces, holders = "[\x20\x09-\x0d]+", defaultdict(list)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(f"^{spaces}|{spaces}$", "", line))
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(i)
    first = {k: min((i for i in ids if i is not None), default=None) for k, ids in holders.items()}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < min_docs or first[key(x)] == i]
        out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=str)


def test_keeps_first_holder_only(spark):
    docs = spark.createDataFrame([(*r, "a", 7) for r in TEXTS], "doc_id long, text string, source string, n_lines int").repartition(3)
    for min_docs in (2, 3):
        out = dedup_lines(docs, min_docs=min_docs)
        assert out.columns == ["doc_id", "source", "text", "n_lines", "n_dropped"]
        got = sorted(map(tuple, out.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)
        assert got == plain(TEXTS, min_docs)


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
