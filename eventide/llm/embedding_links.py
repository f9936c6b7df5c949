"""Near-duplicate embeddings, found by refining a neighbour graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.common import cut, key_starts, read_table, whole_groups
from eventide.llm.components import connected_components

#: Neighbours in a list, rows of a sorted projection compared at once, and vectors of a component compared in one task.
LIST, WINDOW, BLOCK = 8, 64, 1024
#: Lists that are full of links grow up to this size; groups that fill even these are compared as a whole.
LONGEST = 32
#: To measure recall: vectors whose links are all looked up at once, and the part of the ids that is asked, those divisible by it.
AUDIT, EVERY = 2048, 100


def _matrix(column, size: int) -> np.ndarray:
    """Unit vectors, in double precision."""
    x = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pack():
    @arrow_udf("binary")
    def pack(rows: pa.Array) -> pa.Array:
        out = []
        for x in rows.to_pylist():
            v = np.array([np.nan] if not x or None in x else x, np.float64)
            top = np.abs(v).max()
            out.append((v / top).tobytes() if np.isfinite(top) and top > 0 else None)
        return pa.array(out, pa.binary())

    return pack


def _nearest(ids: np.ndarray, x: np.ndarray, out: list, room: int = LIST) -> None:
    """Append each row's nearest others among ``x`` as (a, b, cosine)."""
    near = x @ x.T
    near[ids[:, None] == ids] = -2
    k = min(room, len(ids) - 1)
    if k > 0:
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        a = np.repeat(np.arange(len(ids)), k)
        out.append((ids[a], ids[at.ravel()], near[a, at.ravel()]))


def _emit(out: list) -> pa.RecordBatch:
    a, b, c = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    real = c > -1.5
    return pa.RecordBatch.from_arrays([pa.array(a[real]), pa.array(b[real]), pa.array(c[real])], ["a", "b", "cosine"])


def _first_graph(vectors: DataFrame, size: int, tables: int, seed: int) -> DataFrame:
    """Neighbours among rows that lie close in the order of random projections' signs; each seed looks twice as far as the one before."""
    window = WINDOW << seed
    planes = np.random.default_rng(seed).standard_normal((size, tables * 62))

    @arrow_udf("array<bigint>")
    def signs(rows: pa.Array) -> pa.Array:
        bits = (_matrix(rows, size) @ planes > 0).reshape(-1, tables, 62)
        return pa.array((bits @ (1 << np.arange(61, -1, -1))).tolist(), pa.list_(pa.int64()))

    def compare(batches):
        for table in whole_groups(batches, ["part"], window * 16):
            ids, x = table.column("id").to_numpy(), _matrix(table.column("v"), size)
            out: list = []
            for i in range(0, max(1, len(ids) - window // 2), window // 2):
                _nearest(ids[i:i + window], x[i:i + window], out)
            yield _emit(out)

    # A part is a short run of the order, so that no run of like vectors meets in one task.
    placed = vectors.select("id", "v", F.posexplode(signs("v")).alias("part", "code"))
    return placed.repartitionByRange("part", "code", "id").sortWithinPartitions("part", "code", "id").mapInArrow(compare, "a bigint, b bigint, cosine double")


def _lists(graph: DataFrame, least: float, room: int = LIST) -> DataFrame:
    """Each vector's ``LIST`` nearest found so far, or ``room`` where these are all links."""
    met = graph.repartition("a").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))  # a pair's cosines may differ in their last digits
    best = met.groupBy("a").agg(F.sort_array(F.collect_list(F.struct("cosine", "b")), asc=False).alias("best"))
    full = F.get("best", F.lit(LIST - 1))["cosine"] >= least
    kept = F.slice("best", F.lit(1), F.when(full, F.lit(room)).otherwise(F.lit(LIST)))
    return best.select("a", F.explode(kept).alias("n")).select("a", "n.b", "n.cosine")


def _full(graph: DataFrame, least: float, room: int) -> DataFrame:
    """``id`` of the vectors with ``room`` links or more in their lists, which may thus lack some."""
    return graph.where(F.col("cosine") >= least).groupBy(F.col("a").alias("id")).count().where(F.col("count") >= room).select("id")


def _enlarged(graph: DataFrame, vectors: DataFrame, size: int, least: float, room: int) -> tuple[DataFrame, DataFrame, int]:
    """The graph with room for more links where lists are full of them, the vectors whose lists are full even so, and that room.

    The room doubles up to ``LONGEST``, and each time the neighbours of the vectors with full lists meet again. They meet
    once more at the end, to fill the room made last.
    """
    first = full = cut(_full(graph, least, room))
    while room < LONGEST and not full.isEmpty():
        room *= 2
        graph = cut(_refined(graph, vectors, size, least, room, full))
        full = cut(_full(graph, least, room))
    if room > LIST and not first.isEmpty():
        graph = cut(_refined(graph, vectors, size, least, room, first))
        full = cut(_full(graph, least, room))
    return graph, full, room


def _refined(graph: DataFrame, vectors: DataFrame, size: int, least: float, room: int = LIST, around: DataFrame | None = None) -> DataFrame:
    """The graph with what each vector's neighbours, and those that list it, find among each other.

    With ``around`` only the neighbours of these vectors meet.
    """
    met = graph.select(F.col("a").alias("at"), F.col("b").alias("id")).unionByName(graph.select(F.col("b").alias("at"), F.col("a").alias("id")))
    if around is not None:
        met = met.join(around.withColumnRenamed("id", "at"), "at", "left_semi")
    many = met.groupBy("at").count().where(F.col("count") > BLOCK)  # listed by very many: these meet in several groups
    dealt = met.join(many, "at", "left").withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))))

    def compare(batches):
        for table in whole_groups(batches, ["at", "part"], 4096):
            ids, x = table.column("id").to_numpy(), _matrix(table.column("v"), size)
            at = np.append(np.flatnonzero(key_starts(table, ["at", "part"])), len(ids))
            out: list = []
            for i, j in zip(at, at[1:]):
                _nearest(ids[i:j], x[i:j], out, room)
            yield _emit(out)

    found = (dealt.select("at", "part", "id").distinct().join(vectors, "id").repartition("at", "part").sortWithinPartitions("at", "part")
             .mapInArrow(compare, "a bigint, b bigint, cosine double"))
    return _lists(graph.unionByName(found), least, room)


def _recall(vectors: DataFrame, points: DataFrame, roots: DataFrame, size: int, least: float) -> float:
    """Of all links of the vectors whose id is divisible by ``EVERY``, the part whose ends are in one component.

    If these have no links, the others are asked too, block by block, until
    links are seen. Pairs count as much as large groups: the result is the lower
    of the mean over links and that over vectors.
    """
    placed = cut(points.join(_members(roots), "id", "left").select("id", "v", F.coalesce("component", "id").alias("component")))
    asked_of = vectors.select("same", F.pmod("id", F.lit(EVERY)).cast("boolean").alias("rest")).join(vectors.groupBy("same").agg(F.min("id").alias("id")), "same")
    asked_of = cut(asked_of.groupBy("id").agg(F.min("rest").alias("rest")).join(placed, "id"))
    sizes = {r.rest: r["count"] for r in asked_of.groupBy("rest").count().collect()}
    links, hits = np.zeros(0), np.zeros(0)
    for rest, block, blocks in [(r, k, -(-sizes[r] // AUDIT)) for r in sorted(sizes) for k in range(-(-sizes[r] // AUDIT))]:
        if rest and len(links):
            break
        asked = asked_of.where((F.col("rest") == rest) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).collect()
        if not asked:
            continue
        own, root = np.array([r.id for r in asked]), np.array([r.component for r in asked])
        x = _matrix(pa.array([bytes(r.v) for r in asked]), size)

        def search(batches, own=own, root=root, x=x):
            n = np.zeros((2, len(own)), np.int64)
            for b in batches:
                ids, at, v = b.column("id").to_numpy(), b.column("component").to_numpy(), _matrix(b.column("v"), size)
                for i in range(0, len(ids), BLOCK):
                    near = (v[i:i + BLOCK] @ x.T >= least) & (ids[i:i + BLOCK, None] != own)
                    n += near.sum(0), (near & (at[i:i + BLOCK, None] == root)).sum(0)
            k = np.flatnonzero(n[0])
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(n[0][k]), pa.array(n[1][k])], ["k", "links", "hits"])

        found = placed.mapInArrow(search, "k bigint, links bigint, hits bigint").groupBy("k").agg(F.sum("links").alias("links"), F.sum("hits").alias("hits")).collect()
        links, hits = np.append(links, [r.links for r in found]), np.append(hits, [r.hits for r in found])
    return float(min(hits.sum() / links.sum(), (hits / links).mean())) if len(links) else 1.0


def _bridges(full: DataFrame, roots: DataFrame, points: DataFrame, size: int, least: float) -> DataFrame | None:
    """Pairs ``(a, b)`` of components that a link joins which no list had room for; None if no list stayed ``full``.

    Such a link has a full list at both ends, so only components of more than
    ``LONGEST`` vectors can have one. They are balls around their smallest
    vector that hold those ends; these balls are compared, and the vectors of
    those near enough to touch are compared with each other.
    """
    ends = cut(full.join(_members(roots), "id"))
    if ends.isEmpty():
        return None
    centres = ends.select(F.col("component").alias("id")).distinct().join(points, "id").select(F.col("id").alias("component"), F.col("v").alias("centre"))

    @arrow_udf("double")
    def angle(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.arccos(np.clip((_matrix(a, size) * _matrix(b, size)).sum(1), -1, 1)))

    radii = (ends.join(points, "id").join(centres, "component").groupBy("component")
             .agg(F.max(angle("v", "centre")).alias("radius"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    balls = cut(radii.join(centres, "component"))
    blocks = -(-balls.count() // BLOCK)
    dealt = (balls.withColumn("own", F.pmod(F.xxhash64("component"), F.lit(blocks)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "component", "radius", "blocks", F.col("centre").alias("v")))

    def touching(batches):
        for table in whole_groups(batches, ["i", "j"], 1):
            ids, r, n, x = *(table.column(c).to_numpy() for c in ("component", "radius", "blocks")), _matrix(table.column("v"), size)
            at = np.append(np.flatnonzero(key_starts(table, ["i", "j"])), len(ids))
            for a, b in zip(at, at[1:]):
                apart = np.arccos(np.clip(x[a:b] @ x[a:b].T, -1, 1))
                p, q = np.nonzero((apart <= r[a:b, None] + r[a:b] + np.arccos(least) + 1e-6) & (ids[a:b, None] < ids[a:b]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[a + p], ids[a + q], n[a + p], n[a + q])], ["a", "b", "of_a", "of_b"])

    pairs = cut(dealt.repartition("i", "j").sortWithinPartitions("i", "j")
                .mapInArrow(touching, "a bigint, b bigint, of_a int, of_b int").distinct())
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = (pairs.join(ends.withColumnRenamed("component", "a"), "a").select("a", "b", "id", F.lit(0).alias("side"), own("of_a").alias("i"), every("of_b").alias("j"))
             .unionByName(pairs.join(ends.withColumnRenamed("component", "b"), "b").select("a", "b", "id", F.lit(1).alias("side"), own("of_b").alias("j"), every("of_a").alias("i"))))
    by = ["a", "b", "i", "j"]

    def linked(batches):
        for table in whole_groups(batches, by, 4096):
            a, b, side, x = *(table.column(c).to_numpy() for c in ("a", "b", "side")), _matrix(table.column("v"), size)
            at = np.append(np.flatnonzero(key_starts(table, by)), len(a))
            met = [i for i, j in zip(at, at[1:]) if (x[i:j][side[i:j] == 0] @ x[i:j][side[i:j] == 1].T >= least).any()]
            yield pa.RecordBatch.from_arrays([pa.array(a[met]), pa.array(b[met])], ["a", "b"])

    return sides.join(points, "id").repartition(*by).sortWithinPartitions(*by).mapInArrow(linked, "a bigint, b bigint").distinct()


def _members(roots: DataFrame) -> DataFrame:
    """``(id, component)`` of every vector with a link, the smallest of each component included."""
    tops = roots.select(F.col("component").alias("id"), "component").distinct()
    return roots.withColumnRenamed("node", "id").unionByName(tops)


def _links_within(members: DataFrame, size: int, least: float) -> DataFrame:
    """``(id, n_links)``: the lists enlarged to the whole component, compared in blocks; ``n`` vectors are equal to a member."""
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    groups = members.groupBy("component").agg(blocks.alias("blocks"))
    dealt = (members.join(groups, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    by = ["component", "i", "j"]

    def count(batches):
        for table in whole_groups(batches, by, 4096):
            ids, own, x = table.column("id").to_numpy(), table.column("own").to_numpy(), _matrix(table.column("v"), size)
            i, j, same = (table.column(c).to_numpy() for c in ("i", "j", "n"))
            at, n = np.append(np.flatnonzero(key_starts(table, by)), len(ids)), np.zeros(len(ids), np.int64)
            for a, b in zip(at, at[1:]):
                near = x[a:b] @ x[a:b].T >= least
                np.fill_diagonal(near, False)
                n[a:b] = (near & ((i[a] == j[a]) | (own[a:b, None] != own[a:b]))) @ same[a:b]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n)], ["id", "n"])

    return (dealt.select(*by, "own", "id", "n", "v").repartition(*by).sortWithinPartitions(*by).mapInArrow(count, "id bigint, n bigint")
            .groupBy("id").agg(F.sum("n").alias("n_links")))


def near_vectors(rows: DataFrame, least: float = 0.95, recall: float = 0.98, rounds: int = 4) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row of ``rows(vec_id, embedding)``.

    Vectors link at a cosine of ``least`` or more. Equal vectors are one node
    of the graph and are counted, not compared. Neighbour lists start from
    sorted random projections and are refined through neighbours of
    neighbours; their links make components. A list that is full of links may
    miss some, so it is enlarged. Large groups fill even the longest lists:
    these groups are compared with each other and joined where they link. Each
    vector is then compared with its whole component. Each round is audited: all vectors whose id is divisible by 100
    are compared with the whole table. Up to ``rounds`` are made, from new
    projections, until ``recall`` is reached; it is an error if it is not.

    Null, zero, non-finite and odd-sized vectors have no links; the usual size
    is that of most rows. Repeated ids count as one vector, their first in
    order; a null id has no links and a null component.
    """
    packed = cut(rows.select(F.col("vec_id").cast("bigint").alias("id"), _pack()("embedding").alias("v")))
    usual = packed.where("v is not null").groupBy(F.octet_length("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return packed.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    size = usual.n // 8
    vectors = cut(packed.where(F.col("id").isNotNull() & (F.octet_length("v") == usual.n)).groupBy("id").agg(F.min("v").alias("v")).withColumn("same", F.md5("v")))
    nodes = cut(vectors.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.min("v").alias("v")))
    points = nodes.select("id", "v")
    graph, room = None, LIST
    for seed in range(rounds):
        fresh = _first_graph(points, size, 8, seed)
        graph = cut(_lists(fresh if graph is None else graph.unionByName(fresh), least, room))
        graph, full, room = _enlarged(cut(_refined(graph, points, size, least, room)), points, size, least, room)
        roots = cut(connected_components(graph.where(F.col("cosine") >= least).select("a", "b")))
        bridges = _bridges(full, roots, points, size, least)
        if bridges is not None:
            roots = cut(connected_components(roots.toDF("a", "b").unionByName(bridges)))
        reached = _recall(vectors, points, roots, size, least)
        if reached >= recall:
            break
    if reached < recall:
        raise RuntimeError(f"{reached:.1%} of the links were found in {rounds} rounds, less than {recall:.1%}; allow more rounds")
    members = _members(roots)
    links = _links_within(members.join(nodes, "id"), size, least)
    found = nodes.select("same", "id", "n").join(members, "id", "left").join(links, "id", "left").select(
        "same", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    placed = vectors.select("id", "same").join(found, "same")
    return (packed.select("id").join(placed, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many it is linked with, and the smallest vector that links reach."""
    return near_vectors(read_table(spark, folder, "embeddings"))
