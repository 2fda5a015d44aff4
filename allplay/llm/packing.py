"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths reaches the driver. A linear program over configurations (which length
classes share a sequence) is solved by multiplicative weights, where a knapsack by dynamic programming
prices the next configuration. Its rounded solution is filled with true lengths, and what is left goes where
it fits best. Every document then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from allplay.llm.hashing import text_slices
from allplay.llm.storage import read_table, stored

#: Length classes of the linear program, each a run of neighbouring lengths.
CLASSES = 64
#: Plans tried, of which the best is used: whether all classes are equally wide, and up to what share of a sequence pieces
#: are left out of the linear program, to fill gaps.
PLANS = ((False, 0.0), (True, 0.375))
#: Precision of the multiplicative weights; rounds grow with it.
SHARPNESS = 24.0
#: Words whose ids a task keeps at a time.
REMEMBERED_WORDS = 1_000_000
LANES = 64


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of texts, with the ids of recent words remembered.

    For a vocabulary file with NFC and lower case as its normal form, a split pattern that drops white space
    and byte-level merges within the parts. The parts are split here, many texts' repeated words being looked
    up instead of merged anew; texts with added tokens or rare case rules go to the tokenizer whole.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known, self.letters = Tokenizer.from_str(vocabulary), {}, _byte_letters()
        told = json.loads(vocabulary)
        self.parts = regex.compile(told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.whole = [x["content"] for x in told["added_tokens"]] + list("\u03a3\u0130\x1c\x1d\x1e\x1f")

    def _part_ids(self, part: str) -> bytes:
        known = self.known.get(part)
        if known is None:
            word = "".join(map(self.letters.__getitem__, part.encode())) if not part.isalpha() or not part.isascii() else part
            known = self.known[part] = array("I", [x.id for x in self.tokenizer.model.tokenize(word)]).tobytes()
        return known

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if any(x in text for x in self.whole):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        words, known = text.lower().split(), self.known
        for word in set(words).difference(known):
            known[word] = self._part_ids(word) if word.isalpha() else b"".join(map(self._part_ids, self.parts.findall(word)))
        ids = b"".join(map(known.__getitem__, words))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return ids


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One per Python worker, so that later tasks of the worker find its words."""
    return WordTokenizer(vocabulary)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids per document: doc_id, piece, start, length, ids_crc32.

    A document's ids end with id 0; null text has only that one.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches):
        tokenizer = _tokenizer(vocabulary.value)
        for rows, texts in text_slices(batches, "text"):
            found = []
            for doc, text in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
                ids = tokenizer.encode(text.decode()) + bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    found.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long")


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size the most valuable knapsack holds.

    Bundles of 1, 2, 4, ... pieces of a size make up any number of them.
    """
    best, steps = np.zeros(capacity + 1), []
    for k in np.flatnonzero(values > 0):
        many = 1
        while (room := many * int(sizes[k])) <= capacity:
            gains = best[: capacity + 1 - room] + many * values[k]
            better = gains > best[room:]
            np.copyto(best[room:], gains, where=better)
            steps.append((k, many, room, better))
            many *= 2
    taken, c = np.zeros(len(sizes), dtype=np.int64), capacity
    for k, many, room, better in reversed(steps):
        if c >= room and better[c - room]:
            taken[k] += many
            c -= room
    return taken


def configurations(sizes: np.ndarray, needed: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each so that, together, they hold ``needed`` items of each size."""
    covered, used = np.zeros(len(sizes)), defaultdict(float)
    while len(sizes) and (covered < needed).any():
        short = covered < needed
        weights = np.where(short, np.exp(-SHARPNESS * covered / needed), 0) * sizes
        taken = _best_configuration(sizes, weights, capacity)
        held = taken > 0
        amount = max(1.0, (needed[held] / taken[held]).min() / SHARPNESS)
        covered += amount * taken
        used[tuple(taken)] += amount
    return sorted(((np.array(k), v) for k, v in used.items()), key=lambda x: -x[1])


def common_classes(counts: dict[int, int]) -> dict[int, list[int]]:
    """Longest length of each class, and the class's lengths from the longest on.

    With more than CLASSES lengths, neighbours share a class until they hold their share of all tokens; a length
    that is common enough has a class of its own.
    """
    share = sum(x * n for x, n in counts.items()) / CLASSES if len(counts) > CLASSES else 0
    classes: dict[int, list[int]] = {}
    held = share
    for length in sorted(counts, reverse=True):
        tokens = length * counts[length]
        if held + tokens > share:
            longest, held = length, 0
            classes[longest] = []
        classes[longest].append(length)
        held += tokens
    return classes


def equal_classes(counts: dict[int, int], capacity: int) -> dict[int, list[int]]:
    """The same for classes of equal width, named by their upper ends."""
    width, classes = max(1, capacity // CLASSES), defaultdict(list)
    for length in sorted(counts, reverse=True):
        classes[min(capacity, -(-length // width) * width)].append(length)
    return classes


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences with ``counts[length]`` pieces: the lengths in a sequence, and how many such sequences."""
    plans = (_packed(counts, capacity, equal, int(share * capacity)) for equal, share in PLANS)
    return min(plans, key=lambda packed: sum(n for _, n in packed))


def _packed(counts: dict[int, int], capacity: int, equal: bool, filling: int) -> list[tuple[tuple[int, ...], int]]:
    """One plan, with pieces of up to ``filling`` tokens left out of the linear program."""
    left = dict(sorted(counts.items(), reverse=True))
    done: dict[tuple[int, ...], int] = defaultdict(int)
    lengths = list(left)
    planned = {x: n for x, n in left.items() if x > filling}
    by_class = equal_classes(planned, capacity) if equal else common_classes(planned)
    sizes = np.array(sorted(by_class), dtype=np.int64)
    needed = np.array([sum(left[x] for x in by_class[k]) for k in sizes], dtype=np.float64)
    opened: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))  # by room left
    for taken, times in configurations(sizes, needed, capacity):
        wanted = [int(sizes[k]) for k in np.flatnonzero(taken)[::-1] for _ in range(taken[k])]
        times = int(times)
        while times > 0:
            chosen, spare = [], defaultdict(int)
            for i, k in enumerate(wanted):
                room = capacity - sum(chosen)
                fitting = by_class[k] if i < len(wanted) - 1 else lengths[bisect_left(lengths, -room, key=lambda x: -x) :]  # the last fills up
                length = next((x for x in fitting if left[x] > spare.get(x, 0)), None)
                if length is not None:
                    spare[length] += 1
                    chosen.append(length)
            if len(chosen) < len(wanted):
                break
            n = min(times, *(left[x] // m for x, m in spare.items()))
            for x, m in spare.items():
                left[x] -= n * m
            opened[capacity - sum(chosen)][tuple(chosen)] += n
            times -= n
    for length, n in left.items():
        while n:
            room = next((r for r in range(length, capacity) if opened.get(r)), None)
            if room is None:
                fit = capacity // length
                full, rest = divmod(n, fit)
                for many, times in ((fit, full), (rest, 1)):
                    if many and times:
                        opened[capacity - many * length][(length,) * many] += times
                break
            group, times = opened[room].popitem()
            many = min(room // length, max(1, n // times))
            used = min(times, n // many)
            if used < times:
                opened[room][group] += times - used
            opened[room - many * length][group + (length,) * many] += used
            n -= used * many
    for groups in opened.values():
        for group, n in groups.items():
            done[tuple(sorted(group, reverse=True))] += n
    return list(done.items())


def _places(packed: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """For runs of pieces of one length: length, first rank, pieces per sequence, first sequence, first offset."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for group, n in packed:
        offset = 0
        for length in dict.fromkeys(group):
            many = group.count(length)
            rows.append((length, ranks[length], many, sequence, offset))
            ranks[length] += n * many
            offset += many * length
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Place every document's tokens: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Only documents longer than ``capacity`` are cut. What the driver sees and sends out is bounded by the number
    of different lengths, never by the number of documents. Repeated rows are packed once each.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer_path, capacity).withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(LANES))), "pieces")
    by_lane = stored(pieces.groupBy("length", "lane").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_lane.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = docs.sparkSession.sparkContext.broadcast(_places(pack_lengths(counts, capacity)))

    before = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_lane.select("length", "lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    own = F.row_number().over(Window.partitionBy("length", "lane").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("own", own).join(ahead, ["length", "lane"]).withColumn("rank", F.col("ahead") + F.col("own"))

    def place(batches):
        table = runs.value
        keys = (table[:, 0] << 44) + table[:, 1] if len(table) else np.empty(0, np.int64)
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            _, first, many, sequence, offset = table[at].T
            turn = rank - first
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:5]), pa.array(sequence + turn // many), pa.array(offset + turn % many * length)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return ranked.select(*names[:5], "rank").mapInArrow(place, ", ".join(f"{n} long" for n in names)).withColumn("piece", F.col("piece").cast("int"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, by the word tokenizer in the folder TOKENIZER_DIR."""
    return pack_documents(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
