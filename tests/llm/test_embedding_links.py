"""Vector links against brute force on small made-up vectors."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from eventide.llm import embedding_links
from tests.llm.test_simhash import closure


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 40)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((250, 16))
    x = np.concatenate([centres, centres[:60] + 0.15 * rng.standard_normal((60, 16)), centres[0] + 0.1 * rng.standard_normal((100, 16)), centres[:3], 5 * centres[:3]])
    ids = rng.permutation(len(x)).tolist()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    low = closure(ids, [(ids[i], ids[j]) for i, j in np.argwhere(near) if i < j])
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] + [1.0] * 15), (9003, [None] + [1.0] * 15), (9004, [1.0]), (9005, []), (9006, [float("inf")] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in zip(ids, x)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:1]], "vec_id long, embedding array<double>, component long")
    got = embedding_links.near_vectors(table).collect()
    assert len(got) == len(rows) + len(odd) + 1
    found = {r.vec_id: r for r in got}
    want = dict(zip(ids, near.sum(1) - 1))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)
    assert all(found[i].n_links <= want[i] for i in ids)
    assert sum(found[i].n_links for i in ids) >= 0.98 * sum(want.values())
    assert sum(found[i].component_id == low[i] for i in ids) >= 0.98 * len(ids)


def test_links_between_groups_of_near_copies(spark, monkeypatch):
    """Each vector's nearest are all of its own group; the links to the other group count too."""
    monkeypatch.setattr(embedding_links, "BLOCK", 16)
    rng = np.random.default_rng(5)
    a, b, far = np.linalg.qr(rng.standard_normal((32, 3)))[0].T
    centres = [a, 0.955 * a + (1 - 0.955 ** 2) ** 0.5 * b, far]
    x = np.concatenate([c + 0.002 * rng.standard_normal((50, 32)) for c in centres])
    got = embedding_links.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (99, 0) if i < 100 else (49, 100) for i in range(150)}


def test_full_lists_grow_until_they_hold_all_links(spark):
    """Groups of 20 like vectors: lists of eight can't hold their links, enlarged ones do, and no group is left to compare as a whole."""
    rng = np.random.default_rng(7)
    x = np.repeat(rng.standard_normal((40, 24)), 20, axis=0) + 0.01 * rng.standard_normal((800, 24))
    points = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(x)], "id long, v binary").cache()
    graph = embedding_links._lists(embedding_links._first_graph(points, 24, 8, 0), 0.95)
    assert graph.groupBy("a").count().agg(F.max("count")).first()[0] == embedding_links.LIST
    grown, full, room = embedding_links._enlarged(graph, points, 24, 0.95, embedding_links.LIST)
    links = {(r.a, r.b) for r in grown.where("cosine >= 0.95").collect()}
    assert all(a // 20 == b // 20 for a, b in links) and len(links) >= 0.98 * 800 * 19
    assert full.count() == 0 and room == embedding_links.LONGEST


def test_audit_sees_rare_links(spark):
    x = np.random.default_rng(3).standard_normal((3000, 16))
    x[1] = x[0] + 0.01
    points = spark.createDataFrame([(i, bytearray(v.tobytes())) for i, v in enumerate(x)], "id long, v binary")
    roots = spark.createDataFrame([], "node long, component long")
    own = points.withColumn("same", F.col("id").cast("string"))
    assert embedding_links._recall(own, points, roots, 16, 0.95) == 0
    assert embedding_links._recall(own, points, spark.createDataFrame([(1, 0)], roots.schema), 16, 0.95) == 1
    assert embedding_links._recall(own.where("id > 0"), points.where("id > 0"), roots, 16, 0.95) == 1


def test_too_few_links_found_is_an_error(spark):
    table = spark.createDataFrame([(i, [1.0, i / 100]) for i in range(5)], "vec_id long, embedding array<double>")
    with pytest.raises(RuntimeError, match="more rounds"):
        embedding_links.near_vectors(table, recall=1.01, rounds=1)


def test_empty_table(spark):
    assert embedding_links.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
