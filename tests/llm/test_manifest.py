"""The manifest against a tree built in plain Python."""

import hashlib

from eventide.llm.manifest import folded, proof_text, prove, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and for each the others beside it on every level."""
    beside, at, owner = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(owner) > 1:
        runs = [owner[i:i + 8] for i in range(0, len(owner), 8)]
        for k, p in enumerate(at):
            beside[k].append((runs[p // 8][:p % 8], runs[p // 8][p % 8 + 1:]))
        owner, at = [sha(*r) for r in runs], [p // 8 for p in at]
    return owner[0], beside


def plain(rows):
    """``{(id, leaf): (subroot, root, all digests of the proof)}`` of ``(id, group, leaf)``."""
    groups = {}
    for i, g, leaf in rows:
        groups.setdefault(g, []).append((i, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, leaf in sorted(groups[g], key=lambda r: (r[0] is not None, r))]) for g in names}
    root, upper = climb([trees[g][0] for g in names])
    out = {}
    for g, more in zip(names, upper):
        for (i, leaf), own in zip(sorted(groups[g], key=lambda r: (r[0] is not None, r)), trees[g][1]):
            out[i, leaf] = trees[g][0], root, "".join(x for left, right in own + more for x in left + right)
    return out


def check(spark, rows):
    table = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, lang string, leaf string, root string").repartition(5)
    got = prove(table).select("*", folded("leaf", "path").alias("again"), proof_text("path").alias("proof")).collect()
    want = plain(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.proof) == want[r.doc_id, r.leaf] and r.again == r.root


def test_trees_of_many_sizes(spark):
    sizes = {"en": 700, "de": 64, "fr": 9, "es": 8, None: 1, "": 1, "é": 65, "Z": 2} | {f"x{i}": 1 + i % 3 for i in range(12)}
    check(spark, [(i * 3, g, sha(f"{g}{i}")) for g, n in sizes.items() for i in range(n)])


def test_small_tables(spark):
    for n in (1, 2, 8, 9):
        check(spark, [(i, "en", sha(str(i))) for i in range(n)])
    check(spark, [(1, "en", sha("a")), (1, "de", sha("b"))])
    assert prove(spark.createDataFrame([], "doc_id long, lang string, leaf string")).collect() == []


def test_null_and_repeated_ids(spark):
    rows = [(None, "en", sha("a")), (None, "en", sha("b")), (4, "en", sha("d")), (4, "en", sha("c")), (5, None, sha("e"))]
    check(spark, rows)
    twice = prove(spark.createDataFrame(rows[:1] * 3, "doc_id long, lang string, leaf string")).collect()
    assert len(twice) == 3 and len({r.root for r in twice}) == 1


def test_changed_row_is_found(spark):
    table = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(30)], "doc_id long, lang string, text string")
    proven = prove(table.withColumn("leaf", row_digest(["doc_id", "lang", "text"])))
    later = proven.selectExpr("*", "if(doc_id = 7, 'text 7', text) as now")
    assert [r.doc_id for r in later.where(folded(row_digest(["doc_id", "lang", "now"]), "path") != later.root).collect()] == [7]


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "né", "")], "a long, b string, c string, d string")
    assert row.select(row_digest(["a", "b", "c", "d"])).first()[0] == sha("2:12-3:né0:")
