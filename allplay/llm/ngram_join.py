"""Near-duplicate documents: every pair whose sets of word n-grams have a high Jaccard similarity.

The document by n-gram incidence matrix is multiplied by its transpose in blocks. Only n-grams among the
rarest of a document enter the product: two sets that are similar enough must share one of those. Overlap
counts add up per pair, and pairs that cannot reach the least overlap their sizes demand are dropped
before their whole sets are compared. N-grams that many documents share (large groups of near copies) are
multiplied as dense blocks, which return only the links needed to join a block's documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allplay.llm.components import connected_components
from allplay.llm.hashing import hashed_words, shingles, text_slices
from allplay.llm.storage import one_of_each_row, read_table, stored, without_rows

CLASSES = 1 << 20
CLASS_BLOCK = 1 << 16
DENSE_FROM = 64
BLOCK_DOCS = 1024


def _sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    words, firsts = hashed_words(texts)
    for i in range(len(texts)):
        yield shingles(words[firsts[i] : firsts[i + 1]], width)


def ngram_class_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How often n-grams of each of CLASSES hash classes occur in all texts (a table of fixed size)."""

    def count(batches):
        total = np.zeros(CLASSES, dtype=np.int64)
        for _, part in text_slices(batches, "text"):
            grams = np.concatenate([*_sets(part, width), np.empty(0, np.uint64)])
            total += np.bincount((grams % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)
        lane = int(total.sum() % 32)
        for i in range(0, CLASSES, CLASS_BLOCK):
            yield pa.RecordBatch.from_pydict({"block": [i], "lane": [lane], "counts": [total[i : i + CLASS_BLOCK].tobytes()]})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CLASS_BLOCK, dtype=np.int64)
        for part in rows["counts"]:
            total += np.frombuffer(part, dtype=np.int64)
        return rows.head(1).assign(counts=[total.tobytes()])

    kind = "block long, lane long, counts binary"
    parts = texts.select("text").mapInArrow(count, kind)
    parts = parts.groupBy("block", "lane").applyInPandas(added, kind).groupBy("block").applyInPandas(added, kind)
    blocks = {r["block"]: r["counts"] for r in parts.collect()}
    empty = bytes(8 * CLASS_BLOCK)
    return np.frombuffer(b"".join(blocks.get(i, empty) for i in range(0, CLASSES, CLASS_BLOCK)), dtype=np.int64)


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document the size and a hash of its n-gram set, and the rarest n-grams that any match must touch."""
    counts = docs.sparkSession.sparkContext.broadcast(ngram_class_counts(docs, width))

    def profile(batches):
        for rows, part in text_slices(batches, "text"):
            sizes, marks, rare = [], [], []
            for grams in _sets(part, width):
                n = len(grams)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((grams, counts.value[(grams % np.uint64(CLASSES)).astype(np.int64)]))
                sizes.append(n)
                marks.append(int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True))
                rare.append(grams[order[:keep]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("row_key"), pa.array(sizes, pa.int64()), pa.array(marks, pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                ["doc_id", "row_key", "n", "mark", "rare"])

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(
        profile, "doc_id long, row_key long, n long, mark long, rare array<long>")


def _enough(common, n_a, n_b, percent: int):
    """Whether an overlap reaches the similarity: common / (n_a + n_b - common) >= percent / 100."""
    return (100 + percent) * common >= percent * (n_a + n_b)


def _block_links(percent: int):
    """Multiply one block of the incidence matrix by another and return a forest of the links found."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("mark")
        marks, sizes = rows["mark"].to_numpy(), np.array([len(x) for x in rows["grams"]])
        _, column, seen = np.unique(np.concatenate(rows["grams"].to_list()), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(marks)), sizes)
        shared = np.flatnonzero(seen > 1)
        place = np.full(len(seen), -1)
        place[shared] = np.arange(len(shared))
        common = np.zeros((len(marks), len(marks)), dtype=np.float32)
        at = place[column]
        for i in range(0, len(shared), 4096):
            part = np.zeros((len(marks), min(4096, len(shared) - i)), dtype=np.float32)
            here = (at >= i) & (at < i + 4096)
            part[row[here], at[here] - i] = 1
            common += part @ part.T
        linked = _enough(common, sizes[:, None], sizes[None, :], percent)
        left, found = np.ones(len(marks), dtype=bool), []
        for i in range(len(marks)):  # breadth first from each document not reached yet
            if not left[i]:
                continue
            left[i], queue = False, [i]
            while queue:
                near = np.flatnonzero(linked[j := queue.pop()] & left)
                left[near] = False
                queue += near.tolist()
                found += [(marks[j], marks[k]) for k in near]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100 over word n-grams.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id, n_shingles, component_id, row_key``. row_key is ``xxhash64(doc_id, text)``, component_id the smallest doc_id reachable by links.
    A-Z count as a-z and words end at ASCII white space. A text with fewer words than ``width`` is one
    n-gram. Null texts and texts without words have none and are linked with nothing. Equal sets are one
    node of the link graph, so copies cost nothing beyond their own rows. Repeated rows get a row each.
    """
    spark = docs.sparkSession
    profiles = stored(_profiles(docs, width, percent), "ngram-profiles")
    nodes = profiles.where("n > 0").groupBy("mark").agg(
        F.min("doc_id").alias("least"), F.first("n").alias("n"), F.first("rare").alias("rare"))
    entries = nodes.select("mark", "n", F.size("rare").alias("kept"), F.explode("rare").alias("gram"))
    by_gram = Window.partitionBy("gram")
    shared = stored(entries.withColumn("docs", F.count("*").over(by_gram)).where("docs > 1"), "shared-ngrams")

    few = shared.where(F.col("docs") <= DENSE_FROM)
    a, b = few.alias("a"), few.alias("b")
    alike = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.mark") < F.col("b.mark")) & (
        100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
    pairs = a.join(b, alike).groupBy(F.col("a.mark").alias("a"), F.col("b.mark").alias("b")).agg(
        F.count("*").alias("common"), F.first("a.n").alias("n_a"), F.first("b.n").alias("n_b"),
        F.first(F.greatest(F.col("a.n") - F.col("a.kept"), F.col("b.n") - F.col("b.kept"))).alias("rest"))
    pairs = stored(pairs.where(_enough(F.col("common") + F.col("rest"), F.col("n_a"), F.col("n_b"), percent))
                   .select("a", "b", "n_a", "n_b"), "ngram-pairs")

    many = shared.where(F.col("docs") > DENSE_FROM)
    count = F.ceil(F.col("docs") / BLOCK_DOCS).cast("int")
    own = F.pmod(F.xxhash64("mark"), count).cast("int")
    members = many.select("mark", "gram", own.alias("own"), F.explode(F.sequence(F.lit(0), count - 1)).alias("other"))
    members = members.select("mark", "gram", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    wanted = pairs.select(F.col("a").alias("mark")).union(pairs.select("b")).union(many.select("mark")).distinct()
    chosen = stored(nodes.select("mark").join(wanted, "mark", "left_semi"), "ngram-candidates")

    def whole_sets(batches):
        for rows, part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column("mark"), pa.array([g.view(np.int64) for g in _sets(part, width)], pa.list_(pa.int64()))],
                ["mark", "grams"])

    first_rows = profiles.select("row_key", "mark").join(chosen, "mark").groupBy("mark").agg(F.min("row_key").alias("row_key"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").join(first_rows, "row_key").select("mark", "text")
    sets = texts.mapInArrow(
        whole_sets, "mark long, grams array<long>")
    sets = stored(sets, "ngram-sets").dropDuplicates(["mark"])
    verified = pairs.join(sets.select(F.col("mark").alias("a"), F.col("grams").alias("of_a")), "a").join(
        sets.select(F.col("mark").alias("b"), F.col("grams").alias("of_b")), "b").where(
        _enough(F.size(F.array_intersect("of_a", "of_b")), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
    dense = members.join(sets, "mark").groupBy("gram", "i", "j").applyInPandas(_block_links(percent), "a long, b long")

    groups = connected_components(verified.unionByName(dense))
    named = nodes.select("mark", "least").join(groups, F.col("mark") == F.col("node"), "left").select(
        "mark", "least", F.coalesce("component", "mark").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(smallest, "component").select("mark", "component_id")
    return profiles.join(ids, "mark", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "row_key")


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies (the smallest doc_id) and all other documents.

    Repeated rows stay once. All columns are returned.
    """
    groups = near_duplicates(docs, width, percent)
    extra = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("row_key").distinct()
    return one_of_each_row(without_rows(docs, stored(extra, "near-copies")))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word n-grams, similarity 0.9."""
    return near_duplicates(read_table(spark, base_dir, "documents"), width=3, percent=90).drop("row_key")
