"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import cut, numbered, read_table, with_columns

#: Nodes that are hashed together.
FAN = 8
#: The tree over the groups' own roots; a group's tree is named "=" and the group, or "" for null.
TOP = "/"


def row_digest(columns: list[Column | str]) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that a row's digest and its path lead to."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def proof_text(path: Column | str) -> Column:
    """All digests of a path, from the row's neighbours up to the root."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def _step(run: str, at: str, top: bool) -> Column:
    """What stands beside member ``at`` of a run, on its left and right."""
    digests = F.col(f"{run}.digest")
    return F.struct(F.array_join(F.slice(digests, F.lit(1), F.col(at)), "").alias("left"),
                    F.array_join(F.slice(digests, F.col(at) + 2, F.lit(FAN)), "").alias("right"), F.lit(top).alias("top"))


def _above(runs: DataFrame, level: int) -> DataFrame:
    """The node over each run of ``runs(tree, up, n, run)``."""
    return runs.select(F.struct("tree", F.lit(level).alias("level"), "up").alias("node"), "tree", F.col("up").alias("pos"),
                       F.ceil(F.col("n") / FAN).alias("n"), F.when(F.col("n") == 1, F.col("run")[0]["digest"]).otherwise(F.sha2(F.array_join("run.digest", ""), 256)).alias("digest"))


def _runs(nodes: DataFrame, *more: str) -> DataFrame:
    members = F.array_sort(F.collect_list(F.struct("pos", "digest", *more)), lambda a, b: F.when(a["pos"] < b["pos"], -1).otherwise(1))
    return nodes.groupBy("tree", F.floor(F.col("pos") / FAN).alias("up"), "n").agg(members.alias("run"))


def _climb(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Hash runs of ``nodes(node, tree, pos, n, digest)`` together until each tree has one node.

    Gives ``links(node, up, path)`` from each node to the one above, the roots, and the last level.
    """
    links, roots = [], []
    most = nodes.agg(F.max("n")).first()[0] or 1
    while most > 1:
        roots.append(nodes.where("n = 1"))
        runs = cut(_runs(nodes.where("n > 1"), "node"))
        level += 1
        up = F.struct("tree", F.lit(level).alias("level"), "up").alias("up")
        links.append(runs.select(up, "tree", "run", F.posexplode("run").alias("at", "own"))
                     .select("own.node", "up", F.array(F.when(F.col("tree") == TOP, _step("run", "at", True)).otherwise(_step("run", "at", False))).alias("path")))
        nodes = _above(runs, level)
        most = -(-most // FAN)
    return links, reduce(DataFrame.unionByName, roots, nodes), level


def _paths(links: DataFrame, height: int) -> DataFrame:
    """``links`` lengthened until each leads to the root.

    Every link is joined with the one that starts where it ends, which doubles
    its reach. Nodes that high above are few where many links end in one.
    """
    reach = 1
    while reach < height:
        onward = links.where(F.col("node.level") > reach).select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        links = cut(links.join(onward, "up", "left").select(
            "node", F.coalesce("next", "up").alias("up"), F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path")))
        reach *= 2
    return links


def prove(rows: DataFrame, leaf_col: str = "leaf", group_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot``, the digest of all rows of their group, ``root``, that of the table, and ``path``.

    ``leaf_col`` holds each row's own digest. In each group, runs of eight
    leaves in order of their ids are hashed into one node, and so on up to one;
    the groups' roots, in order of the groups, lead to ``root`` likewise.
    ``path`` lists what stands left and right of the row's branch on every
    level, so that :func:`folded` recomputes the root from the digest alone.

    Nodes first know their own run. Self-joins then double the distance that
    each node's path covers until it ends at the root; leaves take over the
    path of the node above them.

    Rows without a group form one, which comes first; null ids come first in
    their group, and equal ids are ordered by their digest, so repeated rows
    are leaves of their own. An empty table gives an empty result. Columns
    named like a new one are replaced.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    packed = rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"))
    runs = cut(_runs(numbered(packed, ["id", "digest"], "tree"), "row"))
    bottom = _above(runs, 1)
    links, roots, level = _climb(bottom, 1)
    ordered = numbered(roots.select("node", "digest", F.col("tree").alias("name"), F.lit(TOP).alias("tree")), ["name"], "tree")
    more, root, level = _climb(ordered.drop("name"), level)
    top = root.select("digest").first()
    if top is None:
        ends = ["subroot", "root"]
        return with_columns(packed.select("row", *[F.lit("").alias(c) for c in ends], F.array(F.struct(*[F.lit("").alias(c) for c in ("left", "right")])).alias("path")),
                            "row", [*ends, "path"])
    found = runs.select(F.struct("tree", F.lit(1).alias("level"), "up").alias("node"), "n", "run")
    none = F.array().cast("array<struct<left string, right string, top boolean>>")
    if links or more:
        found = found.join(_paths(cut(reduce(DataFrame.unionByName, links + more)), level - 1), "node", "left").withColumn("path", F.coalesce("path", none))
    else:
        found = found.withColumn("path", none)
    start = F.when(F.col("n") == 1, F.col("run")[0]["digest"]).otherwise(F.sha2(F.array_join("run.digest", ""), 256))
    subroot = folded(start, F.filter("path", lambda s: ~s["top"]))
    each = found.withColumn("subroot", subroot).select("n", "run", "path", "subroot", F.posexplode("run").alias("at", "own"))
    path = F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(F.array(_step("run", "at", False)), "path"))
    sides = F.transform(path, lambda s: F.struct(s["left"].alias("left"), s["right"].alias("right")))
    return with_columns(each.select("own.row", "subroot", F.lit(top.digest).alias("root"), sides.alias("path")), "row", ["subroot", "root", "path"])


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its digest, the roots above it, the digest of its proof, and whether the proof holds.

    As a drill, a third of the documents are checked as if their text had been
    lower-cased (A-Z) after the manifest was made.
    """
    docs = read_table(spark, folder, "documents")
    digest = lambda text: row_digest(["doc_id", "source", "lang", "n_chars", text])
    altered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    leaves = docs.select("doc_id", "lang", digest("text").alias("leaf"), F.when(chosen, digest(altered)).alias("found"))
    proven = prove(leaves).withColumn("folded_root", folded(F.coalesce("found", "leaf"), "path"))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(proof_text("path"), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
