"""Packed sequences, archives (whole and damaged) and near-duplicate vectors."""

import io
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from allplay.llm import warc
from allplay.llm.embeddings import near_embeddings
from allplay.llm.packing import WordTokenizer, pack_documents, pack_lengths
from tests.llm.corpus import documents, no_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizers(vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as f:
        own = WordTokenizer(f.read())
    for text in ["", "áb Å", "ΑΣ ΣΑΣ. İstanbul", "x<|endoftext|>y", "don't we'LL 12345 ... \x1c\x85 é\n\tß ﬁ ½ 漢字 👍🏽", "\x00 a\x7f\xa0b", "It'S"]:
        assert own.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes(), text


@pytest.mark.parametrize("lengths", [[], [10], [10] * 9, [7, 3, 6, 4, 5, 5], list(range(1, 11)) * 7])
def test_every_length_is_packed_once(lengths):
    packed = pack_lengths(Counter(lengths), 10)
    assert Counter(x for group, n in packed for x in group * n) == Counter(lengths)
    assert all(sum(group) <= 10 for group, _ in packed)
    assert sum(n for _, n in packed) <= -(-sum(lengths) // 10) + 1


@pytest.mark.parametrize("counts, fewest", [
    ({700: 1000, 674: 2000}, 1000), ({500: 30_000, 548: 10_000}, 10_000), ({600: 1000, 500: 1000, 474: 2000}, 1000), ({2048: 7, 1: 2048}, 8)])
def test_pieces_that_fit_exactly_leave_no_gaps(counts, fewest):
    packed = pack_lengths(counts, 2048)
    assert sum(n for _, n in packed) == fewest
    assert all(sum(n * group.count(x) for group, n in packed) == many for x, many in counts.items())


def test_many_lengths_are_packed_near_the_bound():
    rng = np.random.default_rng(3)
    for lengths in (rng.integers(1, 2049, 20_000), rng.integers(1, 400, 20_000), rng.integers(300, 1100, 20_000)):
        packed = pack_lengths(Counter(lengths.tolist()), 2048)
        assert all(sum(group) <= 2048 for group, _ in packed)
        assert sum(n * len(group) for group, n in packed) == len(lengths)
        assert sum(n for _, n in packed) <= 1.015 * lengths.sum() / 2048 + 1


def test_sequences_hold_whole_documents(spark, vocabulary):
    docs = documents(spark)
    whole = Tokenizer.from_file(vocabulary)
    ids = {}
    for r in docs.collect():
        ids.setdefault(r.doc_id, []).append(np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4"))
    rows = pack_documents(docs, vocabulary, 512).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and r.offset + r.length <= 512 and r.start == 512 * r.piece
        ends[r.sequence_id] = r.offset + r.length
        assert any(zlib.crc32(x[r.start : r.start + 512].tobytes()) == r.ids_crc32 for x in ids[r.doc_id])
    assert sum(r.length for r in rows) == sum(len(x) for found in ids.values() for x in found)
    assert pack_documents(no_documents(spark), vocabulary).count() == 0


def test_archives_give_back_every_page(spark, workdir):
    rows = [(1, "u", "a"), (2, "u", "a"), (3, "u x\ny", None), (4, None, ""), (5, "u", "é\r\n\r\n" * 9000), (None, "u", "a"), (6, "u", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.record_id: r for r in warc.read_archives(warc.write_archives(pages, workdir)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "urn:page:1": ("response", None), "urn:page:2": ("revisit", "urn:page:1"), "urn:page:3": ("response", None), "urn:page:4": ("revisit", "urn:page:3"),
        "urn:page:5": ("response", None), "urn:page:": ("revisit", "urn:page:1"), "urn:page:6": ("response", None)}
    for page, _, html in rows:
        r, payload = found[f"urn:page:{'' if page is None else page}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))


class Held(io.BytesIO):
    def size(self):
        return self.getbuffer().nbytes


@pytest.mark.parametrize("payload_bytes", [300, 90_000])
def test_all_records_of_one_gzip_member(payload_bytes):
    # Archives compressed as one file, whole, with junk inside, cut off and corrupted: made up for this test.
    rng = np.random.default_rng(2)
    records = [zlib.decompress(warc.record_bytes(f"urn:page:{i}", "u", rng.bytes(payload_bytes), None), 31) for i in range(60)]
    names = [f"<urn:page:{i}>" for i in range(60)]
    after = warc.record_bytes("urn:page:after", "u", b"x", None)
    pack = lambda data: (p := zlib.compressobj(1, zlib.DEFLATED, 31)).compress(data) + p.flush()
    read = lambda data: [(at, n, f and f["warc-record-id"]) for at, n, f, _ in warc.salvage(Held(data))]
    whole = pack(b"".join(records))
    assert read(whole + after) == [(0, 0, x) for x in names] + [(len(whole), 0, "<urn:page:after>")]
    junk = pack(b"".join([*records[:9], b"junk", *records[9:], b"tail!"]))
    assert read(junk) == [(0, 0, x) for x in names[:9]] + [(0, 4, None)] + [(0, 0, x) for x in names[9:]] + [(0, 5, None)]
    cut = whole[: len(whole) // 2]
    assert read(cut)[:28] == [(0, 0, x) for x in names[:28]] and read(cut)[-1] == (0, len(cut), None)
    broken = cut + after
    assert read(broken)[:28] == [(0, 0, x) for x in names[:28]] and read(broken)[-2:] == [(0, len(cut), None), (len(cut), 0, "<urn:page:after>")]


@pytest.mark.parametrize("packed", [True, False])
def test_records_after_damage_are_recovered(packed):
    # Deliberately corrupted archives, made up for this test.
    records = [warc.record_bytes(f"urn:page:{i}", "u", bytes([65 + i]) * 300, None) for i in range(5)]
    records = records if packed else [zlib.decompress(r, 31) for r in records]
    broken = bytearray(records[1])
    broken[-20] ^= 255
    data = b"junk" + records[0] + bytes(broken) + records[2] + records[3][:-20] + records[4] + b"WARC/1.1 tail"
    found = list(warc.salvage(Held(data)))
    assert [f["warc-record-id"] for _, _, f, _ in found if f] == ["<urn:page:0>", "<urn:page:2>", "<urn:page:4>"]
    gaps = [(at, n) for at, n, f, _ in found if f is None]
    assert [n for _, n in gaps] == [4, len(broken), len(records[3]) - 20, 13]


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(150, 32))
    points = np.concatenate([centres, centres[:60] + rng.normal(0, 0.12, (60, 32)), centres[:60] + rng.normal(0, 0.2, (60, 32)), centres[:5]]).astype(np.float32)
    labels = [int(i % 3) for i in range(150)] + [i % 3 for i in range(60)] * 2 + [i % 3 for i in range(5)]
    rows = [(i, p.tolist(), y) for i, (p, y) in enumerate(zip(points, labels))]
    n = len(rows)
    odd = [(n, None, 1), (n + 1, [0.0] * 32, 1), (n + 2, [float("nan")] * 32, 1), (n + 3, [None] * 32, 1), (n + 4, rows[0][1], None), (n + 5, [], 1)]
    found = {r.vec_id: r for r in near_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    links = near.sum(axis=1)
    assert sum(links) > 150 and all(found[i].n_links <= links[i] for i in range(n))
    assert sum(found[i].n_links for i in range(n)) >= 0.95 * sum(links)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in odd)
    assert near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_links_of_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    points = unit(0.6 * unit(rng.normal(size=(2400, 48))) + 0.8 * np.eye(48)[0])
    aside = rng.normal(size=(600, 48))
    aside = unit(aside - (aside * points[:600]).sum(axis=1, keepdims=True) * points[:600])
    points = np.concatenate([points, 0.935 * points[:600] + np.sqrt(1 - 0.935**2) * aside])
    near = points @ points.T >= 0.93
    np.fill_diagonal(near, False)
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    found = near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert near.sum() >= 1200 and sum(r.n_links for r in found) >= 0.97 * near.sum()
    assert all(r.n_links <= near[r.vec_id].sum() for r in found)


@pytest.mark.parametrize("length", [1, 2, 40])
def test_links_of_few_vectors(spark, length):
    rows = [(1, [1.0] * length, 1), (2, [1.001] * length, 1), (3, [-1.0] * length, 1)]
    for n in (1, 3):
        found = near_embeddings(spark.createDataFrame(rows[:n], "vec_id long, embedding array<double>, label int")).collect()
        assert sorted((r.vec_id, r.n_links) for r in found) == [(1, int(n > 1)), (2, 1), (3, 0)][:n]
