"""Prepare a document table for training: filter, deduplicate, mix and pack, one written stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm import line_dedup, mixing, packing, quality_rules, simhash
from sensorcast.llm.common import read_documents, stored


def filter_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without later copies of passages, and ``n_chars`` to match."""
    cut = line_dedup.drop_repeated_lines(docs, ranges=None)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in the order in which the sources mix to their weights, which ``mix_slot`` keeps."""
    return mixing.in_mixed_order(docs, mixing.mix_sources(docs, mixing.tempered_weights(docs)), "mix_slot")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with the training sequence and offset each belongs to; sequences follow the mix."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], order="mix_slot")


STAGES = [
    ("quality rules", filter_by_rules),
    ("line dedup", cut_repeated_passages),
    ("SimHash near-dedup", keep_one_near_duplicate),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
