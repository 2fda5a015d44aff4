"""Near-duplicate documents, repeated lines and benchmark items against brute force."""

import random
import re

import pytest

from allplay.llm import ngram_join
from allplay.llm.components import connected_components
from allplay.llm.decontamination import contained_items, without_items
from tests.llm.corpus import documents, no_documents, prose


def grams(text, width, short=True):
    words = re.findall("[^ \t-\r]+", (text or "").lower())
    if len(words) < width:
        return {tuple(words)} if words and short else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def alike(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def linked_groups(rows, sets, percent):
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if alike(sets[i], sets[j], percent) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    return sorted((repr((r.doc_id, len(s), least[g] if s else r.doc_id)) for r, s, g in zip(rows, sets, group)))


@pytest.mark.parametrize("dense_from", [64, 2])
def test_groups_equal_brute_force(spark, monkeypatch, dense_from):
    monkeypatch.setattr(ngram_join, "DENSE_FROM", dense_from)
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 3)
    docs = documents(spark)
    rows = docs.collect()
    found = ngram_join.near_duplicates(docs, 3, 90).collect()
    assert sorted(repr((r.doc_id, r.n_shingles, r.component_id)) for r in found) == linked_groups(rows, [grams(r.text, 3) for r in rows], 90)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    sets = [grams(r.text, 5) for r in kept.collect()]
    whole = [s for s in sets if s]
    assert not any(alike(a, b, 80) for i, a in enumerate(whole) for b in whole[:i])
    assert ngram_join.one_of_each_group(no_documents(spark)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_short_benchmark_items_are_found_word_for_word(spark):
    bench = spark.createDataFrame([(1, "Delta"), (2, "alpha beta"), (3, "one two three four"), (4, "p q r s t u"), (5, " ")], "item_id long, text string")
    texts = ["x alpha BETA y", "alpha x beta", "one two\nthree four", "one two three", "delta", "deltas", "", None, "z p q r s t u", "q r s t"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contained_items(docs, bench).select("doc_id", "item_id", "containment").collect()
    assert sorted(map(tuple, found)) == [(0, 2, 1.0), (2, 3, 1.0), (4, 1, 1.0), (8, 4, 1.0)]
    assert contained_items(no_documents(spark), bench).count() == 0


def test_benchmark_items_in_long_documents(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (5, 9, 30, 59)] + ["too short", None, ""]
    rows, want = [], set()
    for i, item in enumerate(items[:4]):
        words = item.split()
        rows.append((i, f"{prose(rng, 3000)} {item.upper()}\n{prose(rng, 50)}"))
        rows.append((10 + i, f"{prose(rng, 20)} {' '.join(words[: len(words) // 2])} {prose(rng, 20)}"))
        want.add((i, i))
    rows += [(20, None), (21, ""), (22, "too short"), (0, rows[0][1])]
    want.add((22, 4))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert [tuple(r) for r in contained_items(docs, bench).select("doc_id", "item_id").orderBy("doc_id").collect()] == sorted(want)
    assert sorted(r.doc_id for r in without_items(docs, bench).collect()) == [10, 11, 12, 13, 20, 21]
    assert without_items(docs, bench.limit(0)).count() == len(rows)
