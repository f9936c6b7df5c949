"""The corpus pipeline, stage by stage and as a whole, on small documents made up for the test."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def documents():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    good = [(i, " ".join(rng.choices(words, k=80)), rng.choice(["en", "de"]), "web", 0) for i in range(120)]
    bad = [(200 + i, " ".join(rng.choices(["#x", "$$", "|", "&a"], k=60)), "en", "web", 0) for i in range(60)]
    line = "a line that two documents share, word for word"
    extra = [(300, None, None, None, None), (301, "", "en", "web", 0), (302, good[0][1], "en", "web", 0), (303, " ".join(words * 20), "en", None, 0),
             (304, good[1][1][::-1] + "\n" + line, "de", "web", 0), (305, good[2][1][::-1] + "\n" + line, "de", "web", 0), good[5]]
    return good + bad + extra


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = documents()
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i, *_ in rows if i < 300 and i % 2]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.drop_bad_documents(spark, docs, folder)
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns and not kept & {300, 301} and len(kept & set(range(120))) > 100 and len(kept & set(range(200, 260))) < 10
    lines = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    assert "share" in lines[304].text and "share" not in lines[305].text and lines[305].n_chars == len(lines[305].text) and lines[302].text == ""
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    ids = sorted(r.doc_id for r in single.collect())
    assert single.columns == docs.columns and 302 not in ids and 0 in ids and 303 in ids and len({300, 301} & set(ids)) == 1
    mixed = corpus_pipeline.mix_languages(spark, docs, folder)
    assert mixed.columns == docs.columns and {300, 301} <= {r.doc_id for r in mixed.collect()}
    encoded = {r.doc_id: r for r in corpus_pipeline.encode_texts(spark, docs, folder).collect()}
    assert encoded[300].n_tokens == encoded[301].n_tokens == 0 and encoded[303].n_tokens > 60_000 and len(encoded[303].ids) == 4 * encoded[303].n_tokens


def test_whole_run(spark, folder, tmp_path):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "source", "lang", "ids", "n_tokens"]
    assert 20 < out.select("doc_id").distinct().count() < 125
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
