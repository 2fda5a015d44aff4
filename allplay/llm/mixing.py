"""Mix documents from several sources so that each source supplies a wanted share of the words.

Sources have weights; a source's target is its share of all words. A target above the source's own size repeats its
documents, each a whole number of times, and a fraction remains: the chance that a document is taken once more. The cube
method turns these chances into choices. A few documents that hold much of a source are settled first, and the chances of the
others make up for them. Then it moves the chances of a few documents at a time along directions that change
neither the number of words nor the number of documents, until each chance but a few is 0 or 1. Blocks of documents
are settled side by side, the few left over from all blocks of a source meet in fewer blocks, and so on. The last
dozen, of graded sizes, are settled by the choice that comes nearest to the target.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.llm.storage import read_table, stored

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
#: Documents settled together. Each block leaves two of them open.
BLOCK = 1024
#: A document with more than one in so many of its source's words is settled first, and the other documents make up for it.
LARGE = 100
#: Documents of a source that are settled last, by trying all choices. Each has at most half the words of the one before,
#: so that their choices add up to about any number of words.
LANDING = 12
#: Up to so many sources, their table (about 60 bytes each) is sent to every task; beyond, it is joined by a shuffle.
SENT_SOURCES = 100_000


def shared_targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> np.ndarray:
    """Split the sum of ``sizes`` by weight, where no source gets more than ``most`` times its size.

    Weights repeat if there are more sources. What a source can't take is shared again among the others, by weight.
    """
    size = np.asarray(sizes, dtype=np.float64)
    weight = np.resize(np.asarray(weights, dtype=np.float64), len(size))
    target, still, left = np.zeros(len(size)), np.ones(len(size), dtype=bool), size.sum()
    while still.any():
        share = left * weight / weight[still].sum()
        over = still & (share > most * size)
        if not over.any():
            target[still] = share[still]
            break
        target[over] = most * size[over]
        left -= target[over].sum()
        still &= ~over
    return target


def _moved(items: list[list], rng: Random) -> None:
    """Move the chances of three items (size first, chance last) until at least one is 0 or 1; both totals stay."""
    (s, *_), (t, *_), (u, *_) = items
    along = (t - u, u - s, s - t) if not s == t == u else (1, -1, 0)
    ahead = min((1 - x[-1] if d > 0 else x[-1]) / abs(d) for x, d in zip(items, along, strict=True) if d)
    back = min((x[-1] if d > 0 else 1 - x[-1]) / abs(d) for x, d in zip(items, along, strict=True) if d)
    step = ahead if rng.random() * (ahead + back) < back else -back
    nearest = min((min(x[-1] + step * d, 1 - x[-1] - step * d), i) for i, (x, d) in enumerate(zip(items, along, strict=True)) if d)[1]
    for i, (x, d) in enumerate(zip(items, along, strict=True)):
        x[-1] = min(1.0, max(0.0, x[-1] + step * d))
        if i == nearest or min(x[-1], 1 - x[-1]) < 1e-12:
            x[-1] = float(round(x[-1]))


def _landed(items: list[list]) -> None:
    """Settle a few items by a choice with about as many words as expected, and with the number that comes nearest."""
    sizes, chances = (np.array([x[i] for x in items], dtype=np.float64) for i in (0, -1))
    choices = (np.arange(1 << len(items))[:, None] >> np.arange(len(items))) & 1
    words, number = np.abs(choices @ sizes - chances @ sizes), np.abs(choices.sum(1) - chances.sum())
    near = max(words.min(), sizes.sum() / 1000)
    for x, chosen in zip(items, choices[np.lexsort((words, number, np.maximum(words, near)))[0]], strict=True):
        x[-1] = float(chosen)


def _place_large(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle a source's large documents, largest first; ``owed`` is what the mix then has too few words of them."""
    rows, owed = rows.sort_values(["size", "doc_id", "row_key"], ascending=False), 0.0
    chances = []
    for size, chance in zip(rows["size"], rows["chance"], strict=True):
        owed += chance * size
        chances.append(float(2 * owed >= size))
        owed -= chances[-1] * size
    return rows.assign(chance=chances, owed=owed)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle blocks of documents, which arrive one after another with their largest documents first.

    A source's only block is settled to the end. Other blocks leave two documents open, for the next pass.
    """
    names = ["size", "source_no", "doc_id", "row_key", "blocks", "chance"]
    block, last, rng = None, False, Random()
    few: list[list] = []
    waiting: deque[list] = deque()
    done: list[list] = []

    def end_block():
        rest = few + list(waiting)
        if last and rest:
            _landed(rest)
        done.extend(rest)
        few.clear()
        waiting.clear()

    def settled():
        columns = list(zip(*done, strict=True)) or [()] * len(names)
        done.clear()
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.float64())], names)

    for batch in batches:
        for number, *item in zip(*(batch.column(c).to_pylist() for c in ("block", *names)), strict=True):
            _, source, _, _, blocks, _ = item
            if (source, number) != block:
                end_block()
                block, last, rng = (source, number), blocks == 1, Random(f"{source} {number} {blocks}")
            if last and (not waiting or 2 * item[0] <= waiting[-1][0]):
                waiting.append(item)
            else:
                few.append(item)
            if len(waiting) > LANDING:
                few.append(waiting.popleft())
            if len(few) == 3:
                _moved(few, rng)
                done += [x for x in few if x[-1] in (0, 1)]
                few[:] = [x for x in few if x[-1] not in (0, 1)]
        yield settled()
    end_block()
    yield settled()


def _with_sources(rows: DataFrame, sources: DataFrame, many: bool, on) -> DataFrame:
    return rows.join(sources if many else F.broadcast(sources), on)


def mixed_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = 3) -> DataFrame:
    """How often each document enters a mix in which sources supply words by weight.

    ``docs`` has ``doc_id`` (long), ``text`` and ``source``; other columns are ignored. Sources take the weights in
    order of their names by code point, null last. Returns one row per input row: doc_id, size (words, repeats
    counted; null text: 0), source_size, target (words wanted of its source), taken (words the mix takes of it), source, copies and
    row_key (``xxhash64(doc_id, text, source)``). No document comes more than ``most`` times. An empty table gives no rows.
    Documents without words don't change any total and may be taken or not. Repeated rows are documents of their own.
    The choice depends on the rows alone, so a rerun gives the same one.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(
        "doc_id", F.xxhash64("doc_id", "text", "source").alias("row_key"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    table, wanted = [], shared_targets([r["size"] for r in found], weights, most)
    for i, (r, target) in enumerate(zip(found, wanted.tolist(), strict=True)):
        times = min(float(most), target / r["size"]) if r["size"] else 0.0
        table.append((i, r["source"], r["size"], r["n"], target, int(times), times - int(times)))
    sources = spark.createDataFrame(table, "source_no long, source string, source_size long, n long, target double, whole long, chance double")
    many = len(table) > SENT_SOURCES

    joined = _with_sources(sized.withColumnRenamed("source", "name"), sources, many, F.col("name").eqNullSafe(F.col("source")))
    columns = ["source_no", "doc_id", "row_key", "size", "chance"]
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    is_large = LARGE * F.col("size") > F.col("source_size")
    large = stored(joined.where(is_open & is_large).select(*columns).groupBy("source_no").applyInPandas(
        _place_large, "source_no long, doc_id long, row_key long, size long, chance double, owed double"), "large-documents")
    owed = large.groupBy("source_no").agg(F.first("owed").alias("owed"), F.sum("size").alias("large"))
    rest = joined.where(~(is_open & is_large)).join(owed if many else F.broadcast(owed), "source_no", "left")
    extra = F.coalesce(F.col("owed") / F.nullif(F.col("source_size") - F.col("large"), F.lit(0)), F.lit(0.0))
    rest = rest.withColumn("chance", F.when(is_open, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("chance") + extra))).otherwise(F.col("chance")))
    settled = [large.select(*columns), rest.where(~is_open).select(*columns)]
    still, left = rest.where(is_open).select(*columns, "n"), max((r[3] for r in table if r[6]), default=0)
    while left:
        dealt = still.withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("doc_id", "row_key"), "blocks"))
        dealt = dealt.repartition("source_no", "block").sortWithinPartitions("source_no", "block", F.desc("size"), "doc_id", "row_key")
        moved = stored(dealt.mapInArrow(_settle, "size long, source_no long, doc_id long, row_key long, blocks long, chance double"), "mixing")
        settled.append(moved.where(~is_open).select(*columns))
        still = moved.where(is_open).withColumn("n", 2 * F.col("blocks"))
        left = 2 * -(-left // BLOCK) if left > BLOCK else 0
    rows = settled[0]
    for part in settled[1:]:
        rows = rows.unionByName(part)
    copies = F.col("whole") + F.col("chosen").cast("long")
    return _with_sources(rows.withColumnRenamed("chance", "chosen"), sources, many, "source_no").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), "source", copies.alias("copies"), "row_key")


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = 3) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`mixed_sources` takes it."""
    key = "row_of_mix"
    while key in docs.columns:
        key += "_"
    copies = mixed_sources(docs, weights, most).groupBy(F.col("row_key").alias(key)).agg(F.sum("copies").alias("copies")).where("copies > 0")
    copies = copies.select(key, F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(key)
    return docs.withColumn(key, F.xxhash64("doc_id", "text", "source")).dropDuplicates([key]).join(copies, key).select(*docs.columns)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed by source: weights 5, 2, 1 in turn, no document more than three times."""
    return mixed_sources(read_table(spark, base_dir, "documents")).drop("row_key")
