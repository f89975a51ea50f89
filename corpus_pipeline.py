"""Corpus preparation from raw documents to tokens, stage by stage.

Each stage reads what the one before it has written, so a lost executor costs
only work of the stage that runs.  The first four return the columns of the input; the
last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plinth.llm import bpe, line_rules, mixture, repeated_lines, simhash, tables
from plinth.sources import storage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that break a line rule, and documents that fail or lose too much."""
    return line_rules.good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove line runs of 50 words or more that occur in an earlier document."""
    return repeated_lines.first_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample and repeat documents so that sources meet their target weights."""
    return mixture.mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and decoded text of every document.  The vocabulary is word_bpe_49k.json in TOKENIZER_DIR."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, writing each result below spark.checkpoint.dir."""
    folder = storage.work_dir(spark, "corpus")
    docs = tables.documents(spark, data_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
