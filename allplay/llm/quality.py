"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of text features. Weights are learnt from pairs of a good and a bad
document by logistic loss on their feature differences. Documents are kept above a quantile of the scores.
Every labelled document counts for the quantiles and is in at least one pair.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.llm.hashing import hashed_words, text_slices
from allplay.llm.storage import read_table
from allplay.session import scratch_tables

#: Few documents are paired several times, to get about this many pairs.
PAIRS = 60_000
#: Pairs are drawn within groups of about this many documents, with about LEAST_OF_A_KIND or more of each kind.
GROUP_ROWS = 5_000
LEAST_OF_A_KIND = 50
#: Quantiles are exact to one part in this many.
QUANTILE_ACCURACY = 100_000
STEPS = 8
#: The score that separates kept documents from dropped ones.
KEPT_FROM = 0.3
FEATURES = 12
_KIND = np.zeros((256, 6), dtype=np.int32)
_KIND[65:91, 0] = 1  # capitals
_KIND[48:58, 1] = 1  # digits
_KIND[list(b".,;:'\"?-()"), 2] = 1  # marks of prose
_KIND[list(b"!#$%&*+/<=>@[\\]^_`{|}~"), 3] = 1  # symbols
_KIND[[10, 13], 4] = 1  # line ends
_KIND[128:, 5] = 1


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of FEATURES numbers for each whole text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    firsts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    out = np.zeros((len(texts), FEATURES))
    length = np.maximum(np.diff(firsts) - 1, 1)
    for k in range(_KIND.shape[1]):
        sums = np.concatenate(([0], np.cumsum(_KIND[:, k][data])))
        out[:, k] = (np.diff(sums[firsts]) - (k == 4)) / length
    words, places = hashed_words(texts)
    n = np.diff(places)
    again = np.concatenate(([0], np.cumsum(np.concatenate(([False], words[1:] == words[:-1])))))
    within = lambda sums, at: sums[at[1:]] - sums[np.minimum(at[:-1] + 1, at[1:])]
    out[:, 6] = within(again, places) / np.maximum(n, 1)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(places[:-1], places[1:], strict=True)])
    out[:, 7] = distinct / np.maximum(n, 1)
    out[:, 8] = np.log1p(n)
    out[:, 9] = length / np.maximum(n, 1)
    out[:, 10] = n == 0
    out[:, 11] = np.log1p(distinct)
    return out


@dataclass
class Ranking:
    """Strength = sum of the weights of the steps that the features fall on, mapped to 0 to 1."""

    cuts: np.ndarray
    weights: np.ndarray
    middle: float = 0.0
    slope: float = 1.0

    def steps(self, features: np.ndarray) -> np.ndarray:
        return (features[:, :, None] > self.cuts[None]).reshape(len(features), -1).astype(np.float64)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """KEPT_FROM at the learnt quantile of the strengths, rising with strength."""
        odds = np.log(KEPT_FROM / (1 - KEPT_FROM))
        x = odds + self.slope * (self.steps(features) @ self.weights - self.middle)
        return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _quantiles(rows: DataFrame, columns: list[Column], shares: list[float]) -> np.ndarray:
    """The quantiles of each column over all rows."""
    found = rows.select(*[F.percentile_approx(c, F.array(*map(F.lit, shares)), F.lit(QUANTILE_ACCURACY)).alias(f"q{k}") for k, c in enumerate(columns)])
    return np.array(list(found.first()), dtype=np.float64)


def _pairs(rows: DataFrame, model: Ranking, good: int, bad: int) -> DataFrame:
    """Random pairs of a good and a bad document: the difference of their steps, and 1, or turned round, and 0.

    Documents are dealt to groups at random. Those of a rare kind are dealt several times, so that no group lacks them.
    """
    groups = -(-(good + bad) // GROUP_ROWS)
    times = -(-PAIRS // max(good, bad))
    copies = [-(-LEAST_OF_A_KIND * groups // n) if groups > 1 else 1 for n in (bad, good)]
    dealt = rows.withColumn("turn", F.explode(F.sequence(F.lit(1), F.when(F.col("quality") == 1, copies[1]).otherwise(copies[0]))))
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("place", "turn"), F.lit(groups)))

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "turn"])
        steps, is_good = model.steps(np.array(group["features"].tolist())), group["quality"].to_numpy() == 1
        kinds, rng = (np.flatnonzero(is_good), np.flatnonzero(~is_good)), np.random.default_rng(5)
        n = times * max(map(len, kinds)) if min(map(len, kinds)) else 0
        a, b = (np.concatenate([rng.permutation(k) for _ in range(-(-n // len(k)))])[:n] if n else k[:0] for k in kinds)
        turned = np.arange(n) % 2
        return pd.DataFrame({"label": 1.0 - turned, "apart": list((steps[a] - steps[b]) * (1 - 2 * turned[:, None]))})

    pairs = dealt.groupBy("group").applyInPandas(draw, "label double, apart array<double>")
    return pairs.select("label", array_to_vector("apart").alias("apart"))


def fit_ranking(rows: DataFrame) -> Ranking:
    """Learn weights from pairs of a good and a bad document, then the quantile to keep from.

    ``rows`` has place (a hash of the id), quality (0 or 1) and features. The quantile is the share of bad documents.
    Without both kinds all strengths are equal.
    """
    counts = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return Ranking(np.zeros((FEATURES, 1)), np.zeros(FEATURES), middle=-1.0 if good else 1.0)
    shares = [*np.linspace(0, 1, STEPS + 2)[1:-1].tolist(), 0.02, 0.98]
    cuts = _quantiles(rows, [F.get("features", F.lit(k)) for k in range(FEATURES)], shares)
    model = Ranking(cuts, np.zeros(cuts.size))
    learner = LogisticRegression(featuresCol="apart", regParam=1e-4, fitIntercept=False, standardization=False, maxIter=50)
    model.weights = learner.fit(_pairs(rows, model, good, bad)).coefficients.toArray().round(6)

    def strengths(batches):
        for batch in batches:
            features = np.array(batch.column("features").to_pylist()).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(model.steps(features) @ model.weights)], ["strength"])

    found = rows.select("features").mapInArrow(strengths, "strength double")
    return replace(model, middle=float(_quantiles(found, [F.col("strength")], [bad / (good + bad)])[0, 0]))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """place, quality and features of each labelled document. Texts are measured where they are read, so only numbers are shuffled."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("most")).where("quality = most")

    def measure(batches):
        for rows, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(list(text_features(texts)), pa.list_(pa.float64()))], ["doc_id", "features"])

    measured = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, features array<double>")
    return measured.join(known.drop("most"), "doc_id").select(F.xxhash64("doc_id").alias("place"), "quality", "features")


def learnt_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all labelled documents."""
    with scratch_tables(docs.sparkSession) as scratch:
        return fit_ranking(scratch(labelled_features(docs, labels), "document-features"))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1), predicted (1 from KEPT_FROM on).

    Labels (doc_id, quality 0 or 1) count only for rows where ``learn_from`` holds; ids with contradicting
    labels are left out. Null and empty texts are scored as texts without words.
    """
    model = docs.sparkSession.sparkContext.broadcast(learnt_ranking(docs, labels.where(learn_from)))

    def score(batches):
        for rows, texts in text_slices(batches, "text"):
            scores = model.value.scores(text_features(texts))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("held_out"), pa.array(scores), pa.array((scores >= KEPT_FROM).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", F.coalesce(~learn_from, F.lit(True)).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents; a fixed fifth of the ids is never learnt from."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"), learn)
