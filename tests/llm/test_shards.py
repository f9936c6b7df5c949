"""Shards against a plain running sum over small made-up rows."""

import itertools

from eventide.llm.shards import balanced_shards, text_size, write_shards


def plain(sizes, shards):
    """Shard of each row, in order."""
    total, out = sum(sizes), []
    for end, size in zip(itertools.accumulate(sizes), sizes):
        out.append(min(shards - 1, (2 * end - size) * shards // (2 * total)))
    return out


def check(rows, shards):
    got = sorted(rows, key=lambda r: r.doc_id)
    sizes = [r.size for r in got]
    assert [r.shard for r in got] == plain(sizes, shards)
    held = {k: list(v) for k, v in itertools.groupby(got, key=lambda r: r.shard)}
    assert all([r.slot for r in v] == list(range(len(v))) for v in held.values())
    assert all(abs(sum(r.size for r in held.get(k, [])) - sum(sizes) / shards) <= max(sizes) for k in range(shards))


def test_equal_parts(spark):
    rows = [(i, (i * 7919) % 500 + 1, "old") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, shard string").repartition(7)
    for shards in (1, 3, 40):
        out = balanced_shards(docs, shards)
        assert out.columns == ["doc_id", "size", "shard", "slot"]
        check(out.collect(), shards)


def test_one_row_larger_than_a_part_and_few_rows(spark):
    check(balanced_shards(spark.createDataFrame([(i, 10_000 if i == 3 else 1) for i in range(9)], "doc_id long, size long"), 4).collect(), 4)
    assert balanced_shards(spark.createDataFrame([], "doc_id long, size long"), 4).collect() == []


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, 5), (None, 5), (1, None), (1, 5), (2, 5)], "doc_id long, size long")
    got = balanced_shards(docs, 2).collect()
    assert sorted(r.shard for r in got) == [0, 0, 1, 1, 1] or sorted(r.shard for r in got) == [0, 0, 0, 1, 1]
    assert all(r.shard == 0 for r in got if r.doc_id is None)


def test_written_shards(spark, scratch):
    docs = spark.createDataFrame([(i, "x" * (i % 50) if i % 9 else None, "en") for i in range(400)], "doc_id long, text string, lang string")
    write_shards(docs, f"{scratch}/shards", 5)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(tuple, back.select("doc_id", "text", "lang").collect())) == sorted(map(tuple, docs.collect()))
    check(back.select("doc_id", text_size().alias("size"), "shard", "slot").collect(), 5)
