"""What the responses hold: an inventory of every field, whatever the layout of the bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allplay.functions import pyudf
from allplay.operators.snapshots import valid_rows


def payload_profile(logs: DataFrame) -> DataFrame:
    """One row per (endpoint, path, json_type) found in valid responses (see :func:`allplay.functions.pyudf.json_fields`).

    Tasks send on counts, not bodies. Rows that were appended more than once are found by their ids
    alone; each copy is counted, and the counts of rows with n copies are divided by n.
    """
    rows = valid_rows(logs).select("endpoint", "request_id", "ts_load", "res")
    repeated = logs.groupBy("endpoint", "request_id").agg(F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(repeated, ["endpoint", "request_id"], "left").select(
        "endpoint", F.coalesce("copies", F.lit(1)).alias("copies"), F.unix_micros("ts_load").alias("ts_load"), "res")
    found = rows.mapInArrow(pyudf.count_json_fields, (
        "endpoint string, copies long, path string, json_type string, responses long, occurrences long, first_seen long, last_seen long"))
    per_copies = found.groupBy("endpoint", "path", "json_type", "copies").agg(
        F.sum("responses").alias("responses"), F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return per_copies.groupBy("endpoint", "path", "json_type").agg(
        F.sum(F.expr("responses div copies")).alias("responses"), F.sum(F.expr("occurrences div copies")).alias("occurrences"),
        F.timestamp_micros(F.min("first_seen")).alias("first_seen"), F.timestamp_micros(F.max("last_seen")).alias("last_seen"))
