"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new sub-folder path under ``spark.checkpoint.dir``; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then neither recompute it nor depend on executors that held its shuffle files.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def renamed_apart(df: DataFrame, other: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with names that ``other`` does not have, and these names."""
    taken, names = {c.lower() for c in other.columns}, []
    for name in df.columns:
        while name.lower() in taken:
            name += "_"
        names.append(name)
        taken.add(name.lower())
    return df.toDF(*names), names


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``xxhash64(doc_id, text)`` is in the one column of ``keys``."""
    keys, (key,) = renamed_apart(keys, docs)
    return docs.join(keys, F.xxhash64(docs["doc_id"], docs["text"]) == keys[key], "left_anti")


def one_of_each_row(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each pair of doc_id and text."""
    row = "row"
    while row in map(str.lower, docs.columns):
        row += "_"
    return docs.withColumn(row, F.xxhash64("doc_id", "text")).dropDuplicates([row]).drop(row)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
