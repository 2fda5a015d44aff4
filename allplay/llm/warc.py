"""WARC archives: write payloads with revisits for repeats, and read archives that may be damaged.

The writer makes each record its own gzip member; the reader also takes members that hold many. It checks every
record (compression, lengths, digest). After a failed check it searches for the next member or version line that
starts a valid record, goes on from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.llm.storage import read_table, shared_folder, stored

ARCHIVE_BYTES = 64 << 20
WINDOW = 1 << 20
DATE = "2024-01-01T00:00:00Z"
_STARTS = (b"\x1f\x8b\x08", b"WARC/1.")
RECORD_KIND = ("archive string, position long, gap_bytes long, record_id string, record_type string, refers_to string, "
               "url string, payload_digest string, payload_bytes long")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` names an earlier one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {DATE}",
            f"WARC-Target-URI: {' '.join((url or 'urn:none').split())}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            f"Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{refers_to}>"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Window:
    """Random reads of a file through one cached stretch of it."""

    starts = _STARTS

    def __init__(self, file):
        self.file, self.at, self.data, self.size = file, 0, b"", file.size()

    def read(self, at: int, n: int) -> bytes:
        if not self.at <= at <= at + n <= self.at + len(self.data):
            self.file.seek(at)
            self.at, self.data = at, self.file.read(max(n, 4 * WINDOW))
        return self.data[at - self.at : at - self.at + n]

    def find_start(self, at: int) -> int:
        """The next place from ``at`` on where a member or a version line may start; the size if there is none."""
        while at < self.size:
            part = self.read(at, WINDOW)
            if found := [i for s in self.starts if (i := part.find(s)) >= 0]:
                return at + min(found)
            if at + len(part) >= self.size:
                break
            at += len(part) - len(_STARTS[1]) + 1
        return self.size


class _Member(_Window):
    """Forward reads of what the gzip member at ``place`` unpacks to.

    A first pass finds its size, its end in the file and whether it is whole; only short members are kept from it.
    """

    starts = _STARTS[1:]

    def __init__(self, file: _Window, place: int):
        self.file, self.place, self.end, self.damaged = file, place, None, False
        self.at, self.data, self.size, self.more = 0, bytearray(), 0, iter(())
        for part in self._unpacked():
            self.size += len(part)
            if self.size <= 4 * WINDOW:
                self.data += part
        if self.size > 4 * WINDOW:
            self.data, self.more = bytearray(), self._unpacked()

    def _unpacked(self) -> Iterator[bytes]:
        unpack, place = zlib.decompressobj(31), self.place
        while not unpack.eof and place < self.file.size:
            part, before = self.file.read(place, min(1 << 14, self.file.size - place)), unpack.copy()
            try:
                data = unpack.decompress(part)
            except zlib.error:
                self.damaged = True
                break
            place += len(part)
            yield data
        if unpack.eof:
            self.end = place - len(unpack.unused_data)
        elif self.damaged:  # all that comes before the damage
            for i in range(len(part)):
                try:
                    data = before.decompress(part[i : i + 1])
                except zlib.error:
                    return
                yield data

    def read(self, at: int, n: int) -> bytes:
        while self.at + len(self.data) < min(at + n, self.size):
            self.data += next(self.more)
        return bytes(self.data[at - self.at : at - self.at + n])

    def forget(self, before: int) -> None:
        self.read(before, 0)
        del self.data[: before - self.at]
        self.at = before

    def trusts(self, fields: dict[str, str], end: int) -> bool:
        """Whether a record that ends at ``end`` counts. If the member is not whole, its checksum vouches for nothing:
        then another record must follow, and after damage the payload must have been checked by its digest."""
        if self.end is not None:
            return True
        checked = fields.get("warc-type") == "response" and fields.get("warc-payload-digest", "").startswith("sha1:")
        return self.read(end, 7) == _STARTS[1] and (checked or not self.damaged)

    def records(self) -> Iterator[tuple[int, dict[str, str] | None, bytes]]:
        """Records as (0, headers, block) and, in a whole member, unpacked bytes beside them as (bytes, None, b"")."""
        at, lost = 0, None
        while at < self.size:
            self.forget(at)
            found = _record_at(self, at)
            if found and self.trusts(found[0], at + found[2]):
                if lost is not None and self.end is not None:
                    yield at - lost, None, b""
                lost = None
                yield 0, found[0], found[1]
                at += found[2]
            else:
                lost = at if lost is None else lost
                at = self.find_start(at + 1)
        if lost and self.end is not None:
            yield self.size - lost, None, b""


def _parsed(raw: bytes) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and length of the record that ``raw`` starts with; None if a check fails."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    length = fields.get("content-length", "")
    if not gap or not lines[0].startswith("WARC/1.") or not (length.isascii() and length.isdigit()):
        return None
    block, tail = rest[: int(length)], rest[int(length) : int(length) + 4]
    if len(block) != int(length) or tail != b"\r\n\r\n":
        return None
    told = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response" and told.startswith("sha1:") and told[5:] != payload_digest(block.partition(b"\r\n\r\n")[2]):
        return None
    return fields, block, len(head) + 4 + int(length) + 4


def _record_at(file: _Window, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and length of the unpacked record at ``at``; None if there is no whole one."""
    if file.read(at, 7) != _STARTS[1]:
        return None
    size = WINDOW // 16
    while True:
        raw = file.read(at, min(size, file.size - at))
        head, gap, _ = raw.partition(b"\r\n\r\n")
        told = [x.split(b":")[1].strip() for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")]
        if gap and told and told[0].isdigit():
            need = len(head) + 8 + int(told[0])
            return _parsed(file.read(at, need)) if at + need <= file.size else None
        if gap or at + len(raw) >= file.size or size > 4 * WINDOW:
            return None
        size *= 4


def salvage(file) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Records of a seekable file as (position, 0, headers, block); damaged stretches as (position, bytes, None, b"").

    Records of one gzip member share its position. Bytes that are no record within a whole member count unpacked. A
    damaged member gives the records before the damage, and a stretch that starts with the member.
    """
    window, at, lost = _Window(file), 0, None
    while at < window.size:
        if window.read(at, 3) == _STARTS[0]:
            member = _Member(window, at)
            found, end = member.records(), member.end
        else:
            record = _record_at(window, at)
            found, end = iter([(0, *record[:2])] if record else []), record and at + record[2]
        any_found = False
        for gap, fields, block in found:
            if lost is not None:
                yield lost, at - lost, None, b""
                lost = None
            yield at, gap, fields, block
            any_found = True
        if any_found and end is not None:
            at = end
        else:
            lost = at if lost is None else lost
            at = window.find_start(at + 1)
    if lost is not None:
        yield lost, window.size - lost, None, b""


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages(page_id, url, html)`` and return the written files: ``archive``.

    Of rows with equal payloads of at least ``least_bytes``, those with the smallest page_id hold the payload
    and the others revisit it. A task that is run again writes new files; only the files of tasks that ended
    are returned. Null html is an empty payload; a row without page_id never becomes the one referred to
    unless all its copies lack one, and is then a response.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("sha"))
    firsts = rows.where(F.octet_length("html") >= least_bytes).groupBy("sha").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "sha", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches):
        out = name = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(1), batch.column(2).cast(pa.binary()), batch.column(3))), strict=True):
                if out is None:
                    name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    store, path = _opened(name)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                page, url, html, first = row
                out.write(record_bytes(f"urn:page:{'' if page is None else page}", url, html, None if first is None else f"urn:page:{first}"))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return stored(rows.mapInArrow(write, "archive string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the files in ``archive``, and a row with ``gap_bytes`` for each damaged stretch."""

    def read(batches):
        names = [x.split()[0] for x in RECORD_KIND.split(", ")]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = _opened(name)
                rows = []
                with store.open_input_file(path) as file:
                    for at, gap, fields, block in salvage(file):
                        f = fields or {}
                        told = f.get("payload-length", "")
                        size = int(told) if told.isdigit() else len(block.partition(b"\r\n\r\n")[2]) if fields else None
                        rows.append((name, at, gap, f.get("warc-record-id", "").strip("<>") or None, f.get("warc-type"), f.get("warc-refers-to", "").strip("<>") or None,
                                     f.get("warc-target-uri"), f.get("warc-payload-digest", "").removeprefix("sha1:") or None, size))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=kinds)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=kinds)

    kinds = pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in (x.split() for x in RECORD_KIND.split(", "))])
    spread = archives.repartition(max(1, archives.count()))
    return spread.mapInArrow(read, RECORD_KIND)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back from there."""
    archives = write_archives(read_table(spark, base_dir, "pages"), shared_folder(spark, "warc"))
    number = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long")
    return read_archives(archives).where("gap_bytes = 0").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
