"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

The classifier is trained in numpy by stochastic gradient descent on a bounded sample of labelled texts.
Part of the sample is held back to calibrate the probabilities, so that a low one is a reason to reject a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.llm.hashing import LOWER, text_slices
from allplay.llm.storage import read_table, stored, without_rows

BUCKETS = 1 << 16
WIDTHS = (2, 4)
DIMENSIONS = 16
#: At most this many labelled texts of each language are expected in the training sample.
SAMPLE_PER_LANGUAGE = 1200
#: A calibrated probability under this means that the prediction is likelier wrong than right.
LEAST_SCORE = 0.5
UNDETERMINED = "und"
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS = np.where((_LETTERS >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint32)


def _subwords(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each width the buckets of the byte n-grams at every place, and where each text starts.

    Each text stands between two spaces; everything but letters counts as a space.
    """
    data = _LETTERS[np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)]
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    found = []
    for width in WIDTHS:
        n = max(0, len(data) - width + 1)
        packed = np.zeros(n, dtype=np.uint32)
        for i in range(width):
            packed = (packed << np.uint32(8)) | data[i : i + n]
        packed = (packed ^ np.uint32(width * 0x01000193)) * np.uint32(0x9E3779B1)
        found.append((packed >> np.uint32(16)).astype(np.uint16))
    return found, starts


@dataclass
class LanguageModel:
    """``table`` holds each subword's share of the logits: its embedding times the softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = LEAST_SCORE

    def logits(self, texts: list[bytes]) -> np.ndarray:
        grams, starts = _subwords(texts)
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for width, found in zip(WIDTHS, grams, strict=True):
            first, last = starts[:-1], np.maximum(starts[1:] + 2 - width, starts[:-1])
            last = np.minimum(last, len(found))
            count += last - first
            for k in range(len(self.languages)):
                sums = np.concatenate(([0.0], np.cumsum(self.table[k][found], dtype=np.float64)))
                total[:, k] += sums[last] - sums[np.minimum(first, last)]
        return total / np.maximum(count, 1)[:, None] + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return softmax(self.sharpness * self.logits(texts))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, bytes]]:
    """About ``per_language`` distinct texts of each language, chosen by a hash of the text; fewer if there are fewer.

    Copies count once, so a text with many copies takes no place from other texts or languages.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: max(1, r["texts"]) for r in docs.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return []
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, per_language / n)).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    rows = docs.where(place < share * 1_000_000).select("lang", "text").distinct().collect()
    return sorted((r["lang"], r["text"].encode()) for r in rows)


def train(sample: list[tuple[str, bytes]], epochs: int = 4, rate: float = 1.0, seed: int = 11) -> LanguageModel:
    """Fit embeddings and softmax weights by SGD on single texts; every fifth text is kept for calibration."""
    languages = sorted({name for name, _ in sample})
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    kept, used = order[::5], np.delete(order, np.s_[::5])
    bags = {}
    for i in used:
        seen, counts = np.unique(np.concatenate([x.astype(np.int64) for x in _subwords([sample[i][1]])[0]]), return_counts=True)
        bags[i] = seen, (counts / counts.sum()).astype(np.float32)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            seen, share = bags[i]
            average = share @ embedding[seen]
            miss = softmax(average @ weights + bias)
            miss[languages.index(sample[i][0])] -= 1
            back = weights @ miss
            weights -= step * np.outer(average, miss)
            bias -= 0.1 * step * miss
            embedding[seen] -= step * np.outer(share, back)
    model = LanguageModel(languages, np.ascontiguousarray((embedding @ weights).T), bias)
    return calibrated(model, [sample[i] for i in kept]) if len(kept) else model


def calibrated(model: LanguageModel, kept: list[tuple[str, bytes]]) -> LanguageModel:
    """Set the sharpness of the probabilities that makes the held-back texts' languages likeliest."""
    logits, truth = model.logits([t for _, t in kept]), np.array([model.languages.index(x) for x, _ in kept])
    loss = lambda s: -np.log(softmax(s * logits)[np.arange(len(truth)), truth] + 1e-12).mean()
    model.sharpness = float(min(np.geomspace(0.25, 16, 25), key=loss))
    return model


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Predict the language of every whole text: doc_id, held_out, lang_pred, score, rejected.

    ``docs`` has doc_id, text and lang; rows where ``learn_from`` holds and lang is known may be sampled for
    training, the others are marked held_out. Only the text enters a prediction. Texts that are null or have
    no letter are "und" with score 0 and rejected, as is every text if nothing is labelled. ``rejected`` also
    marks texts whose prediction is likelier wrong than right.
    """
    return _predicted(docs, learn_from, F.coalesce(~learn_from, F.lit(True)).alias("held_out"))


def _predicted(docs: DataFrame, learn_from: Column, *more: Column) -> DataFrame:
    model = train(labelled_sample(docs.where(learn_from)))
    names, held = np.array([*model.languages, UNDETERMINED]), docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", *more, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"), "text")
    passed = rows.columns[:-2]

    def predict(batches):
        for part, texts in text_slices(batches, "text"):
            known = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & (len(names) > 1)
            chances = held.value.probabilities(texts) if len(names) > 1 else np.zeros((len(texts), 1))
            score = np.where(known, chances.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([
                *(part.column(c) for c in passed), pa.array(names[np.where(known, chances.argmax(axis=1), len(names) - 1)].tolist(), pa.string()),
                pa.array(score), pa.array(~known | (score < held.value.least_score))], [*passed, "lang_pred", "score", "rejected"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-2])
    return rows.mapInArrow(predict, f"{kinds}, lang_pred string, score double, rejected boolean")


def in_known_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with all their columns.

    Null and empty texts and those without letters go. Repeated rows stay or go together.
    """
    rejected = _predicted(docs, learn_from, F.xxhash64("doc_id", "text").alias("row_key")).where("rejected").select("row_key").distinct()
    return without_rows(docs, stored(rejected, "rejected-languages"))


def learning_rows() -> Column:
    """Documents whose label may be learnt: a fixed three quarters, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all documents."""
    return identify_languages(read_table(spark, base_dir, "documents"), learning_rows())
