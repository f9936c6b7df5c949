"""Mix documents so that the expected tokens of each language meet target weights."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from eventide.llm.common import cut, read_table, text_bytes, with_columns

log = logging.getLogger(__name__)

PAIRS = 1 << 16
SPACES = " \t\n\x0b\f\r"
TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def _pairs(text: bytes) -> np.ndarray:
    a = np.frombuffer(text, np.uint8).astype(np.int64)
    return a[:-1] << 8 | a[1:]


def learn_domains(labelled: DataFrame, domains: list[str], domain_col: str = "lang", text_col: str = "text") -> np.ndarray:
    """For each domain the log probability of each byte pair, by the texts labelled with it.

    Each task sends one count for each domain and pair that it saw, however
    many rows it read. Rows with another label or none are left out.
    """
    def count(batches):
        total = np.zeros((len(domains), PAIRS), np.int64)
        for b in batches:
            for t, d in zip(text_bytes(b.column("text")), b.column("domain").to_pylist()):
                if len(t) > 1:
                    np.add.at(total[domains.index(d)], _pairs(t), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "n"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(domain_col).alias("domain")).where(F.col("domain").isin(domains))
    counts = np.full(len(domains) * PAIRS, 0.1)
    for at, n in rows.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect():
        counts[at] += n
    counts = counts.reshape(len(domains), PAIRS)
    return np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def memberships(text: str, weights: np.ndarray):
    """Column of the share of each text that belongs to each domain: the mean posterior of its lines, weighted by their bytes.

    A text without a pair of bytes belongs to all domains alike.
    """
    @arrow_udf("array<double>")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([_shares(t, weights) for t in text_bytes(texts)], pa.list_(pa.float64()))

    return shares(text)


def _shares(text: bytes, weights: np.ndarray) -> list[float]:
    total, size = np.zeros(len(weights)), 0
    for i in range(0, len(text), 1 << 18):  # a very long text in steps
        part = text[i:i + (1 << 18)]
        pairs = _pairs(part)
        if not len(pairs):
            continue
        starts = np.concatenate([[0], np.flatnonzero(pairs[:-1] & 255 == 10) + 1])
        fit = np.add.reduceat(weights[:, pairs], starts, axis=1)
        odds = np.exp(fit - fit.max(0))
        length = np.diff(np.append(starts, len(pairs)))
        total += (odds / odds.sum(0) * length).sum(1)
        size += len(pairs)
    return (total / size).tolist() if size else [1 / len(weights)] * len(weights)


def rate_column(shares: str, steps: list[list[float]]):
    """Each row's rate after projected gradient ``steps``, from 1."""
    past = F.array(*[F.array(*map(F.lit, g)) for g in steps]) if steps else F.array().cast("array<array<double>>")
    along = lambda g: F.aggregate(F.zip_with(shares, g, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(past, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - along(g)))


def fit_rates(rows: DataFrame, targets: np.ndarray, tolerance: float = 1e-4, max_steps: int = 40) -> list[list[float]]:
    """Gradient steps of the least-squares fit of nonnegative rates on ``rows(tokens, shares)``.

    The rows' rates follow from the steps, one number for each domain, so
    nothing but these is kept between passes and each pass brings back one sum
    for each domain. Steps are scaled by the domains' curvature, which meets
    the targets at once unless rates reach 0, and start from rate 1, so rates
    stay as near to 1 as the targets allow. Domains that the shares hardly tell
    apart can't be weighted against each other; where steps bring the sums no
    nearer for such a reason, they end and the gap is logged. Running out of
    steps is an error.
    """
    d = len(targets)
    cross = rows.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * F.get("shares", F.lit(i)) * F.get("shares", F.lit(j))) for i in range(d) for j in range(d)]).first()
    if not cross[0]:
        return []
    scale = np.linalg.pinv(np.array(cross[1:], float).reshape(d, d) / cross[0], rcond=0.01, hermitian=True)
    steps: list[list[float]] = []
    before = np.inf
    while True:
        rate = rate_column("shares", steps)
        sums = rows.select("tokens", "shares", rate.alias("rate")).agg(*[F.sum(F.col("rate") * F.col("tokens") * F.get("shares", F.lit(i))) for i in range(d)]).first()
        off = np.array(sums, float) / cross[0] - targets
        gap = np.abs(off).max()
        if gap < tolerance:
            return steps
        if before - gap < tolerance:
            log.warning("the token sums stay up to %.2f%% off their targets", 100 * gap)
            return steps
        if len(steps) == max_steps:
            raise RuntimeError(f"the token sums are still {gap:.2%} off their targets after {max_steps} steps; allow more")
        before = gap
        steps.append((scale @ off).tolist())


def mix(docs: DataFrame, targets: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
        domain_col: str = "lang") -> DataFrame:
    """``docs`` with ``tokens``, ``shares``, ``rate`` and ``copies``.

    ``targets`` gives each domain's part of all tokens; domains that no row is
    labelled with are left out and the others scaled up to 1. Tokens are words.
    ``shares`` are the text's memberships in the order of the domains' names.
    ``rate`` is how often the document should be read, ``copies`` the rate
    rounded up or down by a hash of the id, so that the expected sums hold.
    Null and empty texts have no tokens and keep one copy, as do all rows
    without any target. Columns named like a new one are replaced.
    """
    targets = targets or TARGETS
    domains = sorted(r[0] for r in docs.where(F.col(domain_col).isin(list(targets))).select(domain_col).distinct().collect())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    inner = F.btrim("text", F.lit(SPACES))
    words = F.size(F.split(inner, "[\\x09-\\x0D ]+"))
    tokens = F.when(F.coalesce(inner, F.lit("")) == "", 0).otherwise(words).cast("long")
    if not domains:
        out = rows.select("row", tokens.alias("tokens"), F.array().cast("array<double>").alias("shares"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
        return with_columns(out, "row", ["tokens", "shares", "rate", "copies"])
    aim = np.array([targets[d] for d in domains])
    share = memberships("text", learn_domains(docs, domains, domain_col, text_col))
    measured = cut(rows.select(tokens.alias("tokens"), share.alias("shares")).where("tokens > 0"))
    steps = fit_rates(measured, aim / aim.sum())
    chance = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 20)) / (1 << 20)
    out = rows.select("row", "id", tokens.alias("tokens"), share.alias("shares")).withColumn(
        "rate", F.when(F.col("tokens") > 0, rate_column("shares", steps)).otherwise(1.0))
    out = out.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
    return with_columns(out, "row", ["tokens", "shares", "rate", "copies"])


def mixed_documents(docs: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix` says."""
    packed = docs.select("doc_id", "text", "lang", F.struct("*").alias("document"))
    copies = mix(packed, targets).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return copies.select("document.*")


def mixed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its tokens, the share of each language, its rate and copies."""
    return mix(read_table(spark, folder, "documents").select("doc_id", "text", "lang")).drop("text", "lang")
