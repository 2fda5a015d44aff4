"""Prepare a corpus of documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps, with the columns of
``documents``; the last returns their places in packed training sequences. Between stages the documents are
written as Parquet, so a stage that fails can start again from what came before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.llm.decontamination import without_items
from allplay.llm.language import in_known_languages, learning_rows
from allplay.llm.line_dedup import without_repeated_lines
from allplay.llm.ngram_join import one_of_each_group
from allplay.llm.packing import pack_documents
from allplay.llm.storage import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return in_known_languages(docs, learning_rows())


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line, and documents of which nothing else is left."""
    cleaned = without_repeated_lines(docs)
    left = (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    return cleaned.where(F.coalesce(left, F.lit(True))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark items", remove_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
