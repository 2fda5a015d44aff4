"""Ranked lexical search: the documents that score highest for each item of a set of texts.

Items are searched in blocks against all documents. Within a task, items and documents each form a tree whose nodes hold,
for every term, the largest weight of any member. For a pair of nodes these maxima bound the score of every item
below one with every document below the other. If the bound is under the weakest of the items' k-th best scores so far, the whole pair
is left out, which loses nothing. Scores are whole numbers, computed exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from allplay.llm.storage import read_table, stored

#: ASCII letters and digits, and all bytes of other characters. Texts are in lower case (A-Z only) before.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
CHUNK_BYTES = 1 << 22
#: Different item texts searched in one pass over the documents; this bounds what each task holds of them.
ITEMS_PER_PASS = 4096
DOCS_PER_TREE = 1024
LEAF = 16
BRANCHES = 4
#: Whole numbers below this are exact in double precision.
EXACT = 1 << 53
NO_ID = (1 << 63) - 1
SALTS = 64


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text; a long text is read in parts."""
    text, counts, at = text.lower(), Counter(), 0
    while at < len(text):
        gap = GAP.search(text, at + CHUNK_BYTES)
        end = gap.start() if gap else len(text)
        counts.update(TERM.findall(text, at, end))
        at = end
    return counts


def _profiles(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document with terms: how many it has, and the known ones among them with their counts."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def profile(batches):
        numbers = known.value
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_PER_TREE):
                part, sizes, found, times = batch.slice(start, DOCS_PER_TREE), [], [], []
                for text in part.column("text"):
                    counts = term_counts(text.as_buffer().to_pybytes()) if text.is_valid else Counter()
                    here = [(numbers[t], n) for t, n in counts.items() if t in numbers]
                    sizes.append(counts.total())
                    found.append([t for t, _ in here])
                    times.append([n for _, n in here])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                    ["doc_id", "n", "terms", "times"])

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        profile, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0")


class Tree:
    """Rows of term weights in leaves of LEAF rows, and the largest weight of each term below every node.

    Rows are ordered by their weightiest term, so that a leaf's rows share terms and its maxima stay low.
    """

    def __init__(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, n_rows: int, n_terms: int):
        heaviest = np.full(n_rows, n_terms)
        by_weight = np.lexsort((term, weight, row))
        last = np.flatnonzero(np.diff(row[by_weight], append=-1))
        heaviest[row[by_weight][last]] = term[by_weight][last]
        self.rows = np.argsort(heaviest, kind="stable")
        place = np.empty(n_rows, dtype=np.int64)
        place[self.rows] = np.arange(n_rows)
        order = np.argsort(place[row], kind="stable")
        self.place, self.term, self.weight = place[row][order], term[order], weight[order]
        leaves = -(-n_rows // LEAF)
        self.starts = np.searchsorted(self.place, np.arange(leaves + 1) * LEAF)
        top = np.zeros((leaves, n_terms))
        np.maximum.at(top, (self.place // LEAF, self.term), self.weight)
        self.levels = [top]  # from the leaves up to a single node
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), BRANCHES), axis=0))

    def leaf(self, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places within the leaf, terms and weights."""
        part = slice(self.starts[i], self.starts[i + 1])
        return self.place[part] - i * LEAF, self.term[part], self.weight[part]

    def below(self, level: int, i: int) -> range:
        return range(i * BRANCHES, min((i + 1) * BRANCHES, len(self.levels[level - 1])))


class Search:
    """The best documents so far for each item, over the documents given in batches."""

    def __init__(self, items: list[list[tuple[int, int]]], weights: np.ndarray, best: int):
        row = np.repeat(np.arange(len(items)), [len(x) for x in items])
        term, times = (np.array([x[i] for item in items for x in item], dtype=np.int64) for i in (0, 1))
        self.weights, self.best = weights, best
        self.tree = Tree(row, term, weights[term] * times, len(items), len(weights))
        self.leaves = []
        for i in range(len(self.tree.levels[0])):
            place, term, weight = self.tree.leaf(i)
            terms, column = np.unique(term, return_inverse=True)
            matrix = np.zeros((len(terms), LEAF), dtype=np.int64)
            matrix[column, place] = weight
            exact = matrix.sum(0).max() * 1_000_000 < EXACT
            self.leaves.append((terms, matrix.astype(np.float64) if exact else matrix))
        padded = len(self.leaves) * LEAF
        self.scores = np.zeros((padded, best), dtype=np.int64)
        self.docs = np.full((padded, best), NO_ID, dtype=np.int64)
        self.weakest = np.ones(padded, dtype=np.int64)  # a document needs this score at least
        self.weakest[len(items):] = NO_ID

    def _weakest_below(self, level: int, i: int) -> int:
        width = LEAF * BRANCHES**level
        return self.weakest[i * width : (i + 1) * width].min()

    def add(self, doc_ids: np.ndarray, row: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
        docs = Tree(row, term, weight, len(doc_ids), len(self.weights))
        ids = doc_ids[docs.rows]
        items, stack = self.tree, [(len(self.tree.levels) - 1, 0, len(docs.levels) - 1, 0, math.inf)]
        while stack:
            a, i, b, j, bound = stack.pop()
            if bound < self._weakest_below(a, i):
                continue
            if not a and not b:
                self._compare(i, docs, j, ids)
                continue
            if a and a >= b:
                below = items.below(a, i)
                bounds = items.levels[a - 1][below] @ docs.levels[b][j]
                pairs = [(a - 1, k, b, j) for k in below]
            else:
                below = docs.below(b, j)
                bounds = docs.levels[b - 1][below] @ items.levels[a][i]
                pairs = [(a, i, b - 1, k) for k in below]
            bounds *= 1 + 1e-9  # above what rounding may have taken from the sums
            stack += sorted(((*p, x) for p, x in zip(pairs, bounds.tolist(), strict=True)), key=lambda p: p[-1])

    def _compare(self, i: int, docs: Tree, j: int, ids: np.ndarray) -> None:
        terms, matrix = self.leaves[i]
        place, term, weight = docs.leaf(j)
        column = np.searchsorted(terms, term)
        held = column < len(terms)
        held[held] = terms[column[held]] == term[held]
        rows = np.zeros((LEAF, len(terms)), dtype=matrix.dtype)
        rows[place[held], column[held]] = weight[held]
        scores = (rows @ matrix).astype(np.int64)
        near = scores >= self.weakest[i * LEAF : (i + 1) * LEAF]
        for k in np.flatnonzero(near.any(0)):
            here, item = np.flatnonzero(near[:, k]), i * LEAF + k
            all_scores = np.concatenate((self.scores[item], scores[here, k]))
            all_docs = np.concatenate((self.docs[item], ids[j * LEAF + here]))
            order = np.lexsort((all_docs, -all_scores))[: self.best]
            self.scores[item], self.docs[item] = all_scores[order], all_docs[order]
            self.weakest[item] = max(1, self.scores[item, -1])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item numbers, documents and scores."""
        item, rank = np.nonzero(self.scores)
        return self.tree.rows[item], self.docs[item, rank], self.scores[item, rank]


def _searched(docs: DataFrame, texts: list[str], best: int) -> DataFrame:
    """The ``best`` documents for each of ``texts``: item (its place in the list), doc_id, score, rank."""
    spark = docs.sparkSession
    counts = [term_counts(t.encode()) for t in texts]
    terms = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    items = [[(terms[t], n) for t, n in c.items()] for c in counts]
    profiles = stored(_profiles(docs, terms), "term-profiles")
    n_docs, length = profiles.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), dtype=np.int64)
    for r in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)
    told = spark.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(*told.value, best)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_PER_TREE):
                part = batch.slice(start, DOCS_PER_TREE)
                size = part.column("n").to_numpy()
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                times = part.column("times").flatten().to_numpy() * 1000
                spread = 25 + 75 * size * n_docs // length
                impact = times * 1_000_000 // (times + 8 * spread[row])
                state.add(part.column("doc_id").to_numpy(), row, part.column("terms").flatten().to_numpy().astype(np.int64), impact)
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in state.found()], ["item", "doc_id", "score"])

    found = profiles.mapInArrow(search, "item long, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    salted = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= best)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= best)


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank (from 1), doc_id, score (a whole number above 0).

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. Terms are runs of
    letters, digits and characters beyond ASCII; A-Z count as a-z. A rare term weighs more, a repeated one a little more, and
    long documents need more of them. Equal scores rank by ascending doc_id, null last. Null and empty texts and texts without
    terms find nothing and are never found. Repeated rows of ``docs`` are found side by side; repeated items get equal rows each.
    """
    spark = docs.sparkSession
    texts = stored(items.select("text").where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")).distinct(), "item-texts")
    passes = -(-texts.count() // ITEMS_PER_PASS)
    results = []
    for i in range(passes):
        block = [r["text"] for r in texts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()]
        if block:
            numbered = spark.createDataFrame(list(enumerate(block)), "item long, text string")
            results.append(_searched(docs, block, best).join(F.broadcast(numbered), "item").drop("item"))
    if not results:
        return items.select("item_id", *(F.lit(None).cast(k).alias(n) for n, k in (("rank", "int"), ("doc_id", "long"), ("score", "long")))).limit(0)
    found = results[0]
    for part in results[1:]:
        found = found.unionByName(part)
    return items.select("item_id", "text").join(found, "text").select(
        "item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
