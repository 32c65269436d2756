"""From raw documents to token ids: each stage works on what the one before it kept.

Run all of it with ``run(spark, folder)``, or the stages one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_pairs, leaked_tests, quality_ranking, repeated_passages, simhash
from ledgerline.llm.queries import VOCABULARY, table, tokenizer_file
from ledgerline.session import run_folder
from ledgerline.sources.tables import store_table

#: More than any document's id.
AFTER_ALL = 1 << 60


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    return quality_ranking.keep_accepted(docs, quality_ranking.train_quality(docs, table(spark, sf_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, that with the smallest id."""
    return simhash.keep_first_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has.

    Documents with passages of the benchmark count as the last. They are dropped next, and
    what a clean document shares with them would be lost if it stood only there.
    """
    found = leaked_tests.find_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    # A stored list has a known size, by which Spark decides whether to send it to all tasks.
    leaked = store_table(found.withColumn("later", F.lit(AFTER_ALL)), run_folder(spark, "corpus"), "leaked")
    later = F.coalesce("later", F.lit(0))
    ordered = docs.join(leaked, "doc_id", "left").withColumn("doc_id", F.col("doc_id") + later)
    return repeated_passages.remove_repeated(ordered).withColumn("doc_id", F.col("doc_id") - later).select(docs.columns)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return leaked_tests.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_pairs.encode_texts(docs, tokenizer_file(VOCABULARY)).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality ranking", keep_quality),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("leaked tests", drop_leaked_tests),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
