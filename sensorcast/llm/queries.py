"""The corpus jobs: each applies one operator to its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm import best_fit, centroids, embedding_dedup, license_scan, line_dedup, mixing, packing, quality_rules, quality_votes, simhash, url_rules
from sensorcast.llm.common import cut_lineage, read_documents

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License wording of every document: places, labels and the share of the text it takes."""
    return license_scan.scan_licenses(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that favours small sources by the square root of their size."""
    docs = read_documents(spark, data_dir)
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 2048 tokens, with a checksum of its ids."""
    tokens = packing.tokenize(read_documents(spark, data_dir), os.environ["TOKENIZER_DIR"])
    pieces = cut_lineage(tokens.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return packing.pack_pieces(pieces)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, learnt from two thirds of the labelled documents."""
    docs = read_documents(spark, data_dir)
    model = quality_votes.train_voters(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = quality_votes.score_quality(docs, model)
    return scored.select("doc_id", (~quality_votes.learnable(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the longest host and path rule that fits its URL."""
    return url_rules.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), url_rules.rule_table(spark, URL_RULES))


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the threshold table."""
    return quality_rules.measure_quality(read_documents(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return embedding_dedup.link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus, and which lines were cut."""
    return line_dedup.drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.simhash_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 4096 tokens filled as documents come, with a checksum of its ids."""
    tokens = best_fit.tokenize_words(read_documents(spark, data_dir), best_fit.vocabulary_file(os.environ["TOKENIZER_DIR"]))
    return best_fit.pack_best_fit(tokens.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, with its squared distance."""
    return centroids.cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
