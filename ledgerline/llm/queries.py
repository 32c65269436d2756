"""The operators applied to whole tables of a folder, with the settings for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import byte_pairs, centroid_clusters, leaked_tests, line_rules, main_text, repeated_passages, secret_scan, simhash, token_counts, url_rules

VOCABULARY, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts over each document and whether it passes the line rules."""
    return line_rules.clean_documents(table(spark, root, "documents")).drop("clean_text")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of the rest."""
    return repeated_passages.removal_report(table(spark, root, "documents"))


def run_leaked_tests(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return leaked_tests.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return simhash.near_copies(table(spark, root, "documents"))


def run_url_rules(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_rules.judge_urls(table(spark, root, "pages"))


def run_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = byte_pairs.encode_texts(table(spark, root, "documents"), tokenizer_file(VOCABULARY))
    return byte_pairs.token_digests(encoded)


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of each document."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file(TOKENIZER))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of each page."""
    return main_text.extract_main_text(table(spark, root, "pages"))


def run_centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each embedding."""
    return centroid_clusters.cluster_vectors(table(spark, root, "embeddings"))


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in each document, by formats learnt from all documents."""
    documents = table(spark, root, "documents")
    return secret_scan.secret_report(secret_scan.find_secrets(documents, secret_scan.learn_formats(documents)))
