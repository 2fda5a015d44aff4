"""Ranked search, source mixing and token alignment against brute force, on small invented documents."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from allplay.llm import alignment, mixing, ranking
from tests.llm.corpus import documents, no_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def _ranked(docs, items, best):
    counted = [(i, c) for i, text in docs if (c := _terms(text))]
    n, length = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            spread = 25 + 75 * c.total() * n // length
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * spread))
                for t, times in _terms(text).items() if t in c)
            if score:
                scores.append((-score, math.inf if doc is None else doc))
        found += [(item, i + 1, None if d == math.inf else d, -s) for i, (s, d) in enumerate(sorted(scores)[:best])]
    return sorted(found, key=repr)


@pytest.mark.parametrize("best", [1, 10])
def test_search_finds_the_best_documents(spark, best):
    docs = documents(spark, n=200)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    asked = [(1, rows[5][1]), (1, rows[5][1]), (2, None), (3, ""), (4, "?!"), (5, "nowhere-to-be-found"), (None, "ONE two two É"), (7, prose(__import__("random").Random(1), 3000))]
    items = spark.createDataFrame(asked, "item_id long, text string")
    got = sorted(map(tuple, ranking.ranked_documents(docs, items, best).collect()), key=repr)
    assert got == _ranked(rows, asked, best)


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranking.ranked_documents(no_documents(spark), items).count() == 0
    assert ranking.ranked_documents(documents(spark), items.limit(0)).count() == 0


def test_terms_of_a_long_text_are_counted_in_parts(monkeypatch):
    text = "one two-three É4 " * 50
    whole = ranking.term_counts(text.encode())
    monkeypatch.setattr(ranking, "CHUNK_BYTES", 7)
    assert ranking.term_counts(text.encode()) == whole == Counter({b"one": 50, b"two": 50, b"three": 50, "É4".encode(): 50})


def test_targets_are_shared_again_above_the_limit():
    assert mixing.shared_targets([100, 100, 100]).tolist() == [187.5, 75.0, 37.5]
    # the first takes 30 at most; the other 180 go to the second and third by 2 to 1
    assert mixing.shared_targets([10, 100, 100]).tolist() == [30.0, 120.0, 60.0]
    assert mixing.shared_targets([0, 0]).tolist() == [0.0, 0.0]


def _mix_source(spark, n=3000):
    rng = np.random.default_rng(3)
    rows = [(i, "word " * int(rng.pareto(1.5) * 20 + 1), ["a", "b", None, "ä"][min(3, int(rng.integers(9)) // 2)]) for i in range(n)]
    return spark.createDataFrame([*rows, (n, None, "a"), (n + 1, "", "empty"), rows[0], rows[0], (None, "some words", "b")], "doc_id long, text string, source string")


def test_sources_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 64)
    docs = _mix_source(spark)
    rows = mixing.mixed_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len((r["text"] or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, mixing.shared_targets([sizes[s] for s in order]), strict=True))
    for source in order:
        of_source = [r for r in rows if r["source"] == source]
        taken = sum(r["taken"] for r in of_source)
        assert abs(taken - targets[source]) <= 0.01 * targets[source], source
        assert all(r["source_size"] == sizes[source] and math.isclose(r["target"], targets[source]) for r in of_source)
        expected = len(of_source) * targets[source] / max(1, sizes[source])
        assert abs(sum(r["copies"] for r in of_source) - expected) <= 12 or not sizes[source]
    assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3 for r in rows)
    again = mixing.mixed_sources(docs.repartition(7)).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))


def test_mixture_repeats_documents(spark):
    docs = _mix_source(spark, 300).selectExpr("*", "1 as copies", "source as row_of_mix")
    mix = mixing.mixture(docs)
    assert mix.columns == docs.columns
    assert mix.count() == sum(r["copies"] for r in mixing.mixed_sources(docs).collect())
    assert mixing.mixed_sources(docs.limit(0)).count() == 0


def _aligned(docs):
    """Walk both tokenizers' tokens side by side."""
    first = Tokenizer.from_file(VOCABULARY)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    letters = alignment.ByteTokenizer(open(VOCABULARY, encoding="utf-8").read()).bytes_of
    pieces = alignment.PieceTokenizer(open(MODEL, "rb").read()).bytes_of
    found, counts = [], Counter()
    for doc, text in docs:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if b"".join(letters[i] for i in a) != b"".join(pieces[i] for i in b) or (text and b"".join(letters[i] for i in a) != (" " + text).encode()):
            a = b = []
        spans = [[(sum(len(t[i]) for i in x[:k]), sum(len(t[i]) for i in x[: k + 1]), i) for k, i in enumerate(x)] for t, x in ((letters, a), (pieces, b))]
        links = [(p, q) for s, e, p in spans[0] for t, f, q in spans[1] if s < f and t < e]
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in x if low <= s < high) for x in spans) for low, high in zip([0, *ends], ends)]
        counts.update(links)
        found.append((doc, len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(((d, a, b, len(g), len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), ";".join(g)) for d, a, b, g, x in found), key=repr)


@pytest.mark.parametrize("pairs_per_pass", [100, 1 << 20])
def test_alignment_equals_a_walk_over_the_tokens(spark, pairs_per_pass):
    odd = ["<|endoftext|> plain </s>", "  two  spaces ", "tab\there\r\n", "▁ sign", "naïve Straße 漢字 😀", "ﬁ ligature", "͸ unassigned", "a​b", "x" * 300]
    docs = documents(spark, n=10).where("length(text) < 1000 or text is null").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], docs.schema))
    got = sorted(map(tuple, alignment.aligned_documents(docs, VOCABULARY, MODEL, pairs_per_pass).collect()), key=repr)
    assert got == _aligned([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert alignment.aligned_documents(no_documents(spark), VOCABULARY, MODEL).count() == 0


def test_pair_index_numbers_its_members_without_gaps():
    members = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    index = alignment.PairIndex(members)
    assert sorted(index.places(members)) == list(range(len(np.unique(members))))
    others = np.setdiff1d(np.arange(50_000, dtype=np.uint64), members)
    assert (index.places(others) == -1).all()
    assert (alignment.PairIndex(members[:0]).places(others) == -1).all()


def test_fast_tokenizer_equals_the_vocabulary_file():
    with open(VOCABULARY, encoding="utf-8") as f:
        tokenizer = alignment.ByteTokenizer(f.read())
    for start in range(1, 0x30000, 97):
        text = "".join(f"a{c} 1{c}{c} {c}." for c in map(chr, range(start, start + 97)) if not 0xD800 <= ord(c) < 0xE000)
        for part in text.split("."):
            assert tokenizer.encode(part) == tokenizer.exact.encode(" " + part, add_special_tokens=False).ids, part
