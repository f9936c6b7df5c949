"""Quality rules for documents, learned from labelled ones as an ordered list of threshold tests."""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import cut, read_table, with_columns

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What rules may test, from the counts of :func:`with_statistics`.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


class Test(NamedTuple):
    """``feature > threshold``, or ``<=`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """How many of the hashed words lie in a window of eight that the text holds twice or more."""
    def covered(windows: Column) -> Column:
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(order, lambda o: F.filter(o, lambda w, k: F.get(o, k - 1)["h"].eqNullSafe(w["h"]) | F.get(o, k + 1)["h"].eqNullSafe(w["h"])))
        at = F.sort_array(F.transform(twice, lambda w: w["i"]))
        steps = _let(at, lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
        total = F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(0)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return F.when(F.size(words) >= WINDOW, _let(words, lambda w: _let(windows(w), covered))).otherwise(0)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that quality rules rest on; all are zero for a null text.

    Words are split at ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in any
    eight-word window that the text holds twice or more. Columns of these names
    are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")).select(
        "row", "text", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x09-\\x0D ]+")).alias("words"),
        lines.alias("lines"))
    out = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).select(
        "row", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        *[F.coalesce(F.regexp_count("text", F.lit(p)), F.lit(0)).cast("long").alias(n) for n, p in (
            ("n_symbols", "[#*$%&|<>]"), ("n_marks", "[!?]"), ("n_capitals", "\\p{Lu}"), ("n_digits", "[0-9]"))],
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated(F.col("hashes")).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("hashes")).cast("long").alias("n_distinct_words"))
    return with_columns(out, "row", out.columns[1:])


def base_failed() -> Column:
    """Under 20 words, or over 30 % of them in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def learn_rules(labelled: DataFrame, min_precision: float = 0.9, min_rows: int = 5, max_rules: int = 12,
                max_tests: int = 3, bins: int = 32) -> list[list[Test]]:
    """Rules that tell bad documents, by sequential covering of ``labelled(bad, <counts>)``.

    Two thirds of the rows grow a rule: the test with the largest information
    gain is added until no good row is left. The others prune it to the prefix
    that tells most bad rows from good ones, and keep it if ``min_precision`` of
    at least ``min_rows`` rows that it covers are bad. Covered rows are then
    left out and the next rule is sought. Thresholds are the features' quantiles.

    Spark counts the rows of each step; the driver gets sums alone. Rows whose
    ``bad`` is null are left out; without bad rows there are no rules.
    """
    names = list(FEATURES)
    cells = F.array(*[F.expr(f"cast({FEATURES[n]} as double)") for n in names])
    rows = labelled.where("bad is not null").select("*", F.pmod(F.xxhash64(*COUNTS, F.lit(7)), F.lit(3)).alias("part"))
    cuts = [sorted(set(x or ())) for x in rows.agg(*[
        F.percentile_approx(F.expr(FEATURES[n]), [i / bins for i in range(1, bins)], 10_000) for n in names]).first()]
    rules: list[list[Test]] = []
    while len(rules) < max_rules:
        rest = rows.where(~covered_by(rules))
        rule: list[Test] = []
        while len(rule) < max_tests:
            test = _best_test(rest.where((F.col("part") > 0) & _all(rule)), cells, names, cuts)
            if test is None:
                break
            rule.append(test)
        rule = _pruned(rest.where("part = 0"), rule, min_precision, min_rows)
        if not rule:
            break
        rules.append(rule)
    return rules


def _all(rule: list[Test]) -> Column:
    out = F.lit(True)
    for test in rule:
        out = out & test.column()
    return out


def covered_by(rules: list[list[Test]]) -> Column:
    """The rules in order, as one conditional expression: true where the first that applies finds the document bad."""
    out = F
    for rule in rules:
        out = out.when(_all(rule), True)
    return out.otherwise(False) if rules else F.lit(False)


def _best_test(rows: DataFrame, cells: Column, names: list[str], cuts: list[list[float]]) -> Test | None:
    bounds = F.array(*[F.array(*map(F.lit, c)).cast("array<double>") for c in cuts])
    place = F.transform(cells, lambda x, k: F.size(F.filter(F.get(bounds, k), lambda c: c < x)))
    counts = (rows.select("bad", F.posexplode(place).alias("feature", "cell"))
              .groupBy("feature", "cell").agg(F.count_if("bad"), F.count_if(~F.col("bad"))).collect())
    table = {(f, c): (p, n) for f, c, p, n in counts}
    total = [sum(v[i] for (f, _), v in table.items() if f == 0) for i in (0, 1)]
    if not total[0] or not total[1]:
        return None
    found = []
    for f, name in enumerate(names):
        below = [0, 0]
        for k, threshold in enumerate(cuts[f]):
            below = [a + b for a, b in zip(below, table.get((f, k), (0, 0)))]
            for above, (p, n) in ((False, below), (True, [t - b for t, b in zip(total, below)])):
                if p:
                    found.append((p * (log2(p / (p + n)) - log2(total[0] / sum(total))), Test(name, above, threshold)))
    gain, test = max(found, default=(0, None))
    return test if gain > 1e-9 else None


def _pruned(rows: DataFrame, rule: list[Test], min_precision: float, min_rows: int) -> list[Test]:
    if not rule:
        return rule
    sums = rows.agg(*[F.count_if(_all(rule[:k]) & (F.col("bad") == bad)) for k in range(1, len(rule) + 1) for bad in (True, False)]).first()
    scores = [(p - n, -k, p, n) for k, (p, n) in enumerate(zip(sums[::2], sums[1::2]), 1) if p + n >= min_rows and p >= min_precision * (p + n)]
    return rule[:-max(scores)[1]] if scores else []


def learn_from_labels(counted: DataFrame, labels: DataFrame) -> list[list[Test]]:
    """Rules from the rows of ``counted(doc_id, <counts>)`` that pass the base test and have a label; quality 0 is bad."""
    bad = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    return learn_rules(cut(counted.where(~base_failed()).join(bad, "doc_id")))


def decide(counted: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``: not failed, and no rule finds it bad."""
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & ~covered_by(rules))


def counts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each row, stored."""
    return cut(with_statistics(docs.select("doc_id", "text")).drop("text"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with their counts, ``base_failed`` and ``kept``, by rules learned from ``labels(doc_id, quality)``.

    A null or empty text fails the base test. Without labels the base test
    decides alone. All rows come back, repeated ones and those with a null id
    too. Columns named like a new one are replaced. Texts are read twice, which
    costs less than moving them.
    """
    return decide(with_statistics(docs), learn_from_labels(counts_of(docs), labels))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, unchanged."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return judge(packed, labels).where("kept").select("document.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts, whether it fails the base test and whether it is kept."""
    counted = counts_of(read_table(spark, folder, "documents"))
    return decide(counted, learn_from_labels(counted, read_table(spark, folder, "labels"))).select(
        "doc_id", *COUNTS, "base_failed", "kept")
