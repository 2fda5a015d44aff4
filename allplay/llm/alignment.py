"""Align the tokens that two tokenizers make of the same texts, and count which tokens go together in the whole corpus.

Both tokenizers cut a text's bytes, so their tokens line up by byte ranges. Every pair of overlapping tokens is a link.
The different pairs of ids get consecutive numbers from a minimal perfect hash, so that each task counts its
links in one dense vector. The vectors are added up in a tree. A second pass aligns the documents again and looks each link's count up.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from allplay.llm.hashing import mix, text_slices
from allplay.llm.packing import _byte_letters
from allplay.llm.storage import read_table, stored

#: How byte-level vocabularies of this kind split a text before they merge bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Different id pairs numbered at a time. Beyond, pairs are counted in several passes, by their second id.
PAIRS_PER_PASS = 1 << 23
VECTOR_PART = 1 << 16
LONG_RUN = 10_000


class ByteTokenizer:
    """Token ids of a byte-level vocabulary file. Special tokens within a text are plain text."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        told, letters = json.loads(vocabulary), {c: b for b, c in _byte_letters().items()}
        special = {x["content"]: x["id"] for x in told["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in told["model"]["vocab"].items() if t not in special}
        self.bytes_of = [b""] * (max(*ranks.values(), *special.values()) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self.fast = tiktoken.Encoding("byte-level", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_str(vocabulary)
        self.exact.encode_special_tokens = True
        self.runs = re.compile(r"\s{%d}|\S{%d}" % (LONG_RUN, LONG_RUN))
        self.settled = set("\t\n\r")

    def _all_settled(self, text: str) -> bool:
        """Whether all versions of Unicode put each character in the same class."""
        for c in set(text) - self.settled:
            old, new = unicodedata.ucd_3_2_0.category(c)[0], unicodedata.category(c)[0]
            if old != new or new == "C":
                return False
            self.settled.add(c)
        return True

    def encode(self, text: str) -> list[int]:
        """The ids of a space and the text. Rare characters and endless runs, which two libraries may cut differently, go to the slower one."""
        text = " " + text
        if self._all_settled(text) and (len(text) < LONG_RUN or not self.runs.search(text)):
            return self.fast.encode_ordinary(text)
        return self.exact.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """Token ids of a sentencepiece model, which puts a space before the text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.vocab_size())))]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(vocabulary: str, model: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    """One pair per Python worker."""
    return ByteTokenizer(vocabulary), PieceTokenizer(model)


class PairIndex:
    """Numbers the members of a set of 64-bit numbers from 0, without gaps, in about 4 bits each.

    Each level has a bit for every slot that exactly one of the numbers still unplaced falls on; the others go on to the next
    level. A number's place is the count of bits before its own. The members are kept in that order, to tell them from others.
    """

    def __init__(self, members: np.ndarray):
        self.levels, before, left = [], 0, np.unique(members.astype(np.uint64))
        while len(left):
            words = len(left) // 40 + 1
            slot = self._slots(left, len(self.levels), words)
            alone = np.bincount(slot.astype(np.int64), minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, before + np.cumsum(counts) - counts))
            before += int(counts.sum())
            left = left[~alone[slot.astype(np.int64)]]
        self.members = np.zeros(before, dtype=np.uint64)
        everyone = np.unique(members.astype(np.uint64))
        self.members[self._places(everyone)] = everyone

    @staticmethod
    def _slots(numbers: np.ndarray, level: int, words: int) -> np.ndarray:
        return mix(numbers + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(64 * words)

    def _places(self, numbers: np.ndarray) -> np.ndarray:
        places, open_ = np.full(len(numbers), -1, dtype=np.int64), np.arange(len(numbers))
        for level, (bits, before) in enumerate(self.levels):
            slot = self._slots(numbers[open_], level, len(bits))
            word, bit = (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)
            held = (bits[word] >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            places[open_[held]] = (before[word] + lower)[held]
            open_ = open_[~held]
        return places

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number, -1 for numbers that are no members."""
        places = self._places(numbers)
        if len(self.members):
            places[self.members[places] != numbers] = -1
        return places


class Alignment:
    """The tokens of several documents by two tokenizers, lined up by the bytes they stand for.

    ``a`` and ``b`` hold each document's ids as bytes; the widths say how many bytes of text an id stands for.
    """

    def __init__(self, a: list[bytes], b: list[bytes], width_a: np.ndarray, width_b: np.ndarray):
        kind_a, kind_b = map(id_kind, (width_a, width_b))
        self.a, self.b = np.frombuffer(b"".join(a), kind_a), np.frombuffer(b"".join(b), kind_b)
        self.from_a = np.cumsum([0, *map(len, a)]) // kind_a.itemsize
        self.from_b = np.cumsum([0, *map(len, b)]) // kind_b.itemsize
        ends_a, ends_b = np.cumsum(width_a[self.a]), np.cumsum(width_b[self.b])
        ending = np.zeros((ends_a[-1] if len(ends_a) else 0) + 1, dtype=np.uint8)
        ending[ends_a] = 1
        ending[ends_b] += 2
        ends = np.flatnonzero(ending)  # tokens overlap up to the next place where one of either kind ends
        of_a, of_b = (ending[ends] & 1) > 0, (ending[ends] & 2) > 0
        token_a, token_b = np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b
        self.links = self.a[token_a].astype(np.uint64) << np.uint64(32) | self.b[token_b].astype(np.uint64)
        self.closes = of_a & of_b
        self.last_a, self.last_b = ending[ends_a] == 3, ending[ends_b] == 3
        self.from_link = np.searchsorted(ends, np.concatenate(([0], ends_a))[self.from_a], "right")

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per link."""
        return np.diff(np.concatenate(([0], np.cumsum(values)))[self.from_link])

    def groups(self, names: np.ndarray) -> list[str]:
        """Each document's groups as text, given the text of every id (see :func:`id_names`)."""
        group_a, group_b = np.cumsum(self.last_a) - self.last_a, np.cumsum(self.last_b) - self.last_b
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        name_b = len(names) // 2
        ids = np.concatenate((2 * self.a.astype(np.int64) + self.last_a, name_b + 2 * self.b.astype(np.int64) + self.last_b))[order]
        told, starts = names[ids].tolist(), self.from_a + self.from_b
        return ["".join(told[i:j])[:-1] for i, j in zip(starts[:-1], starts[1:], strict=True)]


def id_kind(widths: np.ndarray) -> np.dtype:
    """The type that stores an id of a vocabulary."""
    return np.dtype("<u2" if len(widths) <= 1 << 16 else "<u4")


def id_names(n: int) -> np.ndarray:
    """The ids below ``n`` with what follows them in a list of groups: within and at the end of a group's first
    tokens, then within and at the end of its second ones."""
    return np.array([f"{i}{c}" for ends in (",|", ",;") for i in range(n) for c in ends], dtype=object)


def _encoded(docs: DataFrame, files: tuple[str, bytes], widths: list[np.ndarray]) -> DataFrame:
    """Per document its ids by both tokenizers, as bytes; none if the tokens don't make up a space and the text."""
    told = docs.sparkSession.sparkContext.broadcast(files)
    kinds = [id_kind(w) for w in widths]

    def encode(batches):
        both = _tokenizers(*told.value)
        for rows, texts in text_slices(batches, "text"):
            found = []
            for text in texts:
                ids = [t.encode(text.decode()) if text else [] for t in both]
                same = all(b"".join(map(t.bytes_of.__getitem__, x)) == b" " + text for t, x in zip(both, ids, strict=True))
                found.append([np.array(x if same else [], dtype=k).tobytes() for x, k in zip(ids, kinds, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(x, pa.binary()) for x in zip(*found, strict=True))], ["doc_id", "a", "b"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, a binary, b binary").selectExpr(
        "*", "0L as n_best", "0L as count_sum")


def _different_pairs(encoded: DataFrame, widths: list[np.ndarray]) -> DataFrame:
    def pairs(batches):
        seen = np.empty(0, dtype=np.uint64)
        for rows, a in text_slices(batches, "a"):
            seen = np.union1d(seen, Alignment(a, rows.column("b").to_pylist(), *widths).links)
            if len(seen) > PAIRS_PER_PASS:
                yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64))], ["pair"])
                seen = seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64))], ["pair"])

    return encoded.select("a", "b").mapInArrow(pairs, "pair long").distinct()


def _added(batches):
    """Add up the vectors that arrive, part by part."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
    for part, counts in total.items():
        yield pa.RecordBatch.from_pydict({"task": pa.array([0], pa.int32()), "part": pa.array([part], pa.int32()), "counts": [counts.tobytes()]})


def _link_counts(encoded: DataFrame, widths: list[np.ndarray], index) -> np.ndarray:
    """How many links hold each indexed pair, over all documents."""

    def count(batches):
        total = np.zeros(len(index.value.members), dtype=np.int64)
        for rows, a in text_slices(batches, "a"):
            places = index.value.places(Alignment(a, rows.column("b").to_pylist(), *widths).links)
            total += np.bincount(places[places >= 0], minlength=len(total))
        task = TaskContext.get().partitionId()
        for part, start in enumerate(range(0, len(total), VECTOR_PART)):
            counts = total[start : start + VECTOR_PART]
            if counts.any():
                yield pa.RecordBatch.from_pydict({"task": pa.array([task], pa.int32()), "part": pa.array([part], pa.int32()), "counts": [counts.tobytes()]})

    kind = "task int, part int, counts binary"
    vectors = encoded.select("a", "b").mapInArrow(count, kind)
    vectors = vectors.repartition("task").mapInArrow(_added, kind).repartition("part").mapInArrow(_added, kind)
    total = np.zeros(len(index.value.members), dtype=np.int64)
    for r in vectors.collect():
        counts = np.frombuffer(r["counts"], dtype=np.int64)
        total[r["part"] * VECTOR_PART :][: len(counts)] = counts
    return total


def aligned_documents(docs: DataFrame, vocabulary_path: str, model_path: str, pairs_per_pass: int = PAIRS_PER_PASS) -> DataFrame:
    """Line up two tokenizers' tokens of every document: a byte-level vocabulary (A) and a sentencepiece model (B).

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per input row: doc_id, n_a and n_b
    (tokens), n_groups (the shortest stretches that both cut alike), n_links (overlapping tokens), n_best (links whose
    pair of ids is the commonest in the corpus for its B id, ties included), count_sum (over links, how many links of the corpus
    hold the same pair) and groups (``a1,a2|b1;a3|b2,b3``, ids in order). A tokenizes a space and the text, as B does by itself.
    Null and empty texts, and texts that B changes before it cuts them, have no tokens: zeros and an empty text.
    Repeated rows count each. The number of different pairs is at most the product of the vocabularies' sizes; the driver and
    the tasks hold ``pairs_per_pass`` of them at a time, about 17 bytes each.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, encoding="utf-8") as f, open(model_path, "rb") as g:
        files = f.read(), g.read()
    widths = [np.array([len(x) for x in t.bytes_of]) for t in _tokenizers(*files)]
    encoded = stored(_encoded(docs, files, widths), "token-ids")
    pairs = stored(_different_pairs(encoded, widths), "token-pairs")
    passes = max(1, -(-pairs.count() // pairs_per_pass))
    pass_of = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), F.lit(passes))  # all pairs of a B id together
    for i in range(passes):
        members = pairs.where(pass_of == i).toArrow().column("pair").to_numpy().astype(np.int64).view(np.uint64)
        index = spark.sparkContext.broadcast(PairIndex(members))
        counts = _link_counts(encoded, widths, index)
        second = (index.value.members & np.uint64(0xFFFFFFFF)).astype(np.int64)
        most = np.zeros(len(widths[1]), dtype=np.int64)
        np.maximum.at(most, second, counts)
        known = spark.sparkContext.broadcast((counts, counts == most[second]))
        encoded = _looked_up(encoded, widths, index, known, i == passes - 1)
        if i < passes - 1:
            encoded = stored(encoded, "token-ids")
    return encoded


def _looked_up(encoded: DataFrame, widths: list[np.ndarray], index, known, is_last: bool) -> DataFrame:
    """Add the counts of the indexed pairs to each document; the last pass also tells its tokens and groups."""
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"] if is_last else encoded.columns

    def look_up(batches):
        texts = id_names(max(map(len, widths))) if is_last else None
        counts, best = known.value
        for rows, a in text_slices(batches, "a"):
            aligned = Alignment(a, rows.column("b").to_pylist(), *widths)
            places = index.value.places(aligned.links)
            held = places >= 0
            found = {
                "n_best": rows.column("n_best").to_numpy() + aligned.per_document(np.where(held, best[places], False)),
                "count_sum": rows.column("count_sum").to_numpy() + aligned.per_document(np.where(held, counts[places], 0)),
            } if len(counts) else {}
            if is_last:
                found |= {
                    "n_a": np.diff(aligned.from_a), "n_b": np.diff(aligned.from_b), "n_links": np.diff(aligned.from_link),
                    "n_groups": aligned.per_document(aligned.closes), "groups": aligned.groups(texts)}
            yield pa.RecordBatch.from_arrays([pa.array(found[n]) if n in found else rows.column(n) for n in names], names)

    kinds = dict(encoded.dtypes) | {"groups": "string"}
    return encoded.mapInArrow(look_up, ", ".join(f"{n} {kinds.get(n, 'long')}" for n in names))


def aligned_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents aligned by two tokenizers in the folder TOKENIZER_DIR; groups are told by their SHA-256."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = aligned_documents(read_table(spark, base_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
