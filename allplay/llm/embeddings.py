"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation learnt on a sample turns vectors into balanced binary codes. Parts of the codes are keys of several
tables, and vectors that share a key in any table are compared, first by Hamming distance, then by their cosine.
How many tables are needed, and how far codes of similar vectors lie apart, is measured on the sample.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.llm.components import connected_components
from allplay.llm.storage import read_table, stored

#: At most about this many vectors are drawn to learn the rotations.
SAMPLE_ROWS = 5000
CODE_BITS = 64
#: Vectors expected per key, and the chance that a pair just similar enough shares a key.
KEY_ROWS = 32
RECALL = 0.985
#: Keys get shorter if their pairs would need more tables than this.
MOST_TABLES = 256


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 25) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code: principal axes, rotated to lie close to their signs."""
    bits = min(CODE_BITS, vectors.shape[1])
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    axes = np.linalg.svd(centred.T @ centred / len(vectors) + 1e-9 * np.eye(vectors.shape[1]))[0][:, :bits]
    flat = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    return mean, axes @ turn


def partners(points: np.ndarray, cosine: float, rng: np.random.Generator) -> list[np.ndarray]:
    """Two made partners of each unit vector at exactly this cosine: one in any direction, one towards another vector."""
    found = []
    for towards in (0.0, 1.0):
        aside = towards * points[rng.permutation(len(points))] + (1e-6 if towards else 1.0) * rng.normal(size=points.shape)
        aside -= np.einsum("ij,ij->i", aside, points)[:, None] * points
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        found.append(cosine * points + math.sqrt(max(0.0, 1 - cosine * cosine)) * aside)
    return found


def plan_tables(points: np.ndarray, rows: int, least_cosine: float) -> tuple[list[tuple[np.ndarray, np.ndarray]], int, int, int]:
    """Rotations, bits of a key, number of tables, and the most bits in which codes of similar vectors differ.

    Keys grow with the logarithm of the rows. Tables are added until they find the wanted share of pairs at the
    least cosine. Subtracting the mean widens angles, so this is measured on the codes and not taken from the cosine.
    """
    bits = min(CODE_BITS, points.shape[1])
    made = partners(points, least_cosine, np.random.default_rng(5))
    rotations, agree = [], []
    for width in range(int(min(bits, max(4, math.ceil(math.log2(max(2, rows / KEY_ROWS)))))), -1, -1):
        per_code = bits // max(1, width)
        missed = np.ones((len(made), len(points)), dtype=bool)
        for table in range(MOST_TABLES):
            k, i = divmod(table, per_code)
            if k == len(rotations):
                mean, projection = learn_rotation(points, k)
                rotations.append((mean, projection))
                on = (points - mean) @ projection > 0
                agree.append(np.stack([((y - mean) @ projection > 0) == on for y in made]))
            missed &= ~agree[k][:, :, i * width : (i + 1) * width].all(axis=2)
            if missed.mean(axis=1).max() <= 1 - RECALL:
                apart = (~agree[0]).sum(axis=2)
                furthest = max(apart.max(), *(apart.mean(axis=1) + 5 * apart.std(axis=1)))
                return rotations[: k + 1], width, table + 1, math.ceil(furthest)
    raise AssertionError("keys without bits find every pair")


def _keyed(vectors: DataFrame, least_cosine: float) -> tuple[DataFrame, int]:
    """``mark, kind, code`` and the keys of every distinct vector, and the most bits in which codes of links differ."""
    most = vectors.groupBy("kind").count().agg(F.max("count"), F.sum("count")).first()
    if not most[1]:
        return vectors.select("mark", "kind", F.lit(0).cast("long").alias("code"), F.array().cast("array<long>").alias("keys")), 0
    share = min(1.0, SAMPLE_ROWS / most[1])
    sample = vectors.where(F.pmod("mark", F.lit(1_000_000)) <= share * 1_000_000).select("vector").limit(2 * SAMPLE_ROWS).collect()
    length = max(len(r["vector"]) for r in sample)
    unit = lambda rows: (x := np.array([np.pad(np.asarray(v, dtype=np.float64)[:length], (0, max(0, length - len(v)))) for v in rows])) / np.maximum(
        np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    points = unit([r["vector"] for r in sample])
    bits = min(CODE_BITS, length)
    rotations, width, tables, furthest = plan_tables(points, most[0], least_cosine)
    per_code = bits // max(1, width)

    def encode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unit(batch.column("vector").to_pylist())
            code, keys = None, []
            for k, (mean, projection) in enumerate(rotations):
                on = ((x - mean) @ projection) > 0
                if code is None:
                    code = (on @ (np.uint64(1) << np.arange(bits, dtype=np.uint64))).astype(np.uint64).view(np.int64)
                for i in range(min(per_code, tables - k * per_code)):
                    part = on[:, i * width : (i + 1) * width] @ (np.int64(1) << np.arange(width, dtype=np.int64))
                    keys.append(part * tables + k * per_code + i)
            yield pa.RecordBatch.from_arrays([
                batch.column("mark"), batch.column("kind"), pa.array(code),
                pa.array(list(np.stack(keys, 1).astype(np.int64)), pa.list_(pa.int64()))], ["mark", "kind", "code", "keys"])

    return vectors.select("mark", "kind", "vector").mapInArrow(encode, "mark long, kind long, code long, keys array<long>"), furthest


def _cosine_at_least(least: float):
    def check(batches):
        for batch in batches:
            if batch.num_rows:
                lists = [batch.column(c) for c in ("of_a", "of_b")]
                x, y = (np.asarray(v.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(batch.num_rows, -1)
                        if len(set(np.diff(v.offsets))) == 1 else None for v in lists)
                if x is None:  # lengths differ between pairs
                    near = np.array([np.dot(p, q) / np.sqrt(np.dot(p, p) * np.dot(q, q)) >= least for p, q in
                                     zip(*([np.asarray(r, dtype=np.float64) for r in v.to_pylist()] for v in lists), strict=True)])
                else:
                    near = np.einsum("ij,ij->i", x, y) / np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y)) >= least
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return check


def near_embeddings(rows: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``least_cosine``.

    ``rows`` has vec_id, embedding (floats) and label. Returns a row for each input row: vec_id, n_links (other
    rows linked directly), component_id (smallest vec_id reachable by links) and kept (whether that is itself).
    Every link is verified; a few links near the least cosine may be missed (see RECALL). Null labels, and vectors
    that are null, empty, zero or hold a null or non-finite number link with nothing. Equal vectors are one node.
    """
    sound = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    kind = F.xxhash64("label", F.size("embedding"))
    rows = rows.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", "embedding")).alias("mark"), kind.alias("kind"), "embedding")
    vectors = stored(rows.where("mark is not null").groupBy("mark").agg(
        F.first("kind").alias("kind"), F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("vector")), "vectors")
    keyed, furthest = _keyed(vectors, least_cosine)
    entries = stored(keyed.select("mark", "kind", "code", F.explode("keys").alias("key")), "vector-keys")
    a, b = entries.alias("a"), entries.alias("b")
    apart = F.bit_count(F.col("a.code").bitwiseXOR(F.col("b.code")))
    pairs = a.join(b, (F.col("a.kind") == F.col("b.kind")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.mark") < F.col("b.mark"))
                   & (apart <= furthest)).select(F.col("a.mark").alias("a"), F.col("b.mark").alias("b")).distinct()
    both = pairs.join(vectors.select(F.col("mark").alias("a"), F.col("vector").alias("of_a")), "a").join(
        vectors.select(F.col("mark").alias("b"), F.col("vector").alias("of_b")), "b")
    links = stored(both.select("a", "b", "of_a", "of_b").mapInArrow(_cosine_at_least(least_cosine), "a long, b long"), "vector-links")

    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = ends.join(vectors.select(F.col("mark").alias("b"), "copies"), "b").groupBy(F.col("a").alias("mark")).agg(F.sum("copies").alias("near"))
    groups = connected_components(links)
    named = vectors.select("mark", "least", "copies").join(groups, F.col("mark") == F.col("node"), "left").withColumn("group", F.coalesce("component", "mark"))
    smallest = named.groupBy("group").agg(F.min("least").alias("smallest"))
    known = named.join(smallest, "group").join(others, "mark", "left").select("mark", "smallest", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"))
    found = rows.select("vec_id", "mark").join(known, "mark", "left")
    component = F.coalesce("smallest", "vec_id")
    return found.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_embeddings(read_table(spark, base_dir, "embeddings"))
