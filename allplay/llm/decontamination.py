"""Find benchmark items inside documents, however long these are.

Items are partitioned by size. An item's sketch is its smallest shingle hashes (a bottom-k MinHash), with k so
large that a document holding enough of the item must hold one of them. Each size partition has a hash bound:
only document shingles up to the bound can meet a sketch. Pairs that meet are verified by exact containment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.llm.sqltext import bound, shingle_hashes, word_hashes
from allplay.llm.storage import read_table, stored, without_rows


def _kept(size, percent: int):
    """How many of ``size`` shingles must be looked up so that a match cannot miss them all."""
    return size - F.ceil(percent * size / 100) + 1


def _documents(docs: DataFrame, widths: list[int]) -> DataFrame:
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), word_hashes(F.col("text")).alias("words"))
    return rows.select("doc_id", "row_key", F.concat(*[shingle_hashes(F.col("words"), w) for w in widths]).alias("shingles"))


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``percent`` % of the distinct shingles.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Returns doc_id,
    item_id, item_shingles, shared, containment and row_key (``xxhash64(doc_id, text)``, which tells rows with
    repeated ids apart). White space ends words and case is ignored. An item with fewer words than ``width`` is one
    shingle, found wherever its words stand one after another. Texts that are null or have no words match nothing.
    Repeated rows count once.
    """
    words = items.select("item_id", word_hashes(F.col("text")).alias("words"))
    size = F.size("words")
    shorter = [r["n"] for r in words.where(size.between(1, width - 1)).select(size.alias("n")).distinct().collect()]
    widths = [width, *sorted(shorter)]
    item_shingles = shingle_hashes(F.col("words"), width)
    for own in shorter:
        item_shingles = F.when(size == own, shingle_hashes(F.col("words"), own)).otherwise(item_shingles)
    sets = words.select("item_id", F.array_sort(F.array_distinct(item_shingles)).alias("shingles"))
    sets = stored(sets.withColumn("item_shingles", F.size("shingles")).where("item_shingles > 0").distinct(), "benchmark-sets")
    sketch = sets.select("item_id", "item_shingles", F.floor(F.log2("item_shingles")).cast("int").alias("part"),
                         F.explode(F.slice("shingles", F.lit(1), _kept(F.col("item_shingles"), percent).cast("int"))).alias("shingle"))
    bounds = {r["part"]: r["most"] for r in sketch.groupBy("part").agg(F.max("shingle").alias("most")).collect()}
    sketches = stored(sketch.select("shingle", "item_id", "item_shingles", "part").distinct(), "benchmark-sketches")

    rows = _documents(docs, widths)
    def reachable(shingles):  # a document is searched only for parts whose items it is long enough to hold
        parts = [F.when(100 * F.size(shingles) >= percent * (1 << part), F.lit(most)) for part, most in bounds.items()]
        return bound(F.greatest(never, never, *parts), lambda most: F.filter(shingles, lambda s: s <= most))

    never = F.lit(-(1 << 63))
    low = rows.select("row_key", F.explode(bound(F.col("shingles"), reachable)).alias("shingle"))
    met = stored(low.join(sketches.select("shingle", "item_id"), "shingle").select("row_key", "item_id").distinct(), "benchmark-candidates")

    suspects = docs.select("doc_id", "text").join(
        met.select("row_key").distinct(), F.xxhash64("doc_id", "text") == F.col("row_key"), "left_semi")
    held = _documents(suspects, widths).select("doc_id", "row_key", F.explode(F.array_distinct("shingles")).alias("shingle")).distinct()
    whole = sets.select("item_id", "item_shingles", F.explode("shingles").alias("shingle"))
    shared = held.join(whole, "shingle").groupBy("row_key", "doc_id", "item_id", "item_shingles").agg(
        F.countDistinct("shingle").alias("shared"))
    return shared.where(100 * F.col("shared") >= percent * F.col("item_shingles")).select(
        "doc_id", "item_id", "item_shingles", "shared", (F.col("shared") / F.col("item_shingles")).alias("containment"), "row_key")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Null and empty texts stay, and so do all repeated rows of a text that stays.
    """
    return without_rows(docs, contained_items(docs, items).select("row_key").distinct())


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share held."""
    return contained_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).drop("row_key")
