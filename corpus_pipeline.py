"""Turn a table of documents into token ids, in stages: judge, clean, deduplicate, mix, encode.

Each stage takes the documents that the one before it kept. A null text counts
as an empty one, very long texts are read whole, repeated rows are documents of
their own until near-duplicates go, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, line_dedup, mixing, quality_rules, simhash
from eventide.llm.common import read_table, small_batches
from eventide.session import work_path


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules learned from ``labels``; null, empty and very short texts fail."""
    return quality_rules.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the lines that one with a smaller id holds too; ``n_chars`` is counted anew."""
    small_batches(spark)
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link, the one with the smallest id; texts without words are one group."""
    small_batches(spark)
    return simhash.representatives(docs, shingle=3, max_bits=2)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its languages' target weights ask, which may be never; texts without words stay once."""
    small_batches(spark)
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, the ids as little-endian 32-bit integers and their number."""
    small_batches(spark)
    return docs.select("doc_id", "source", "lang", bpe.encode("text").alias("ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", drop_bad_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing to target weights", mix_languages),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; each result is stored in the shared work folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
