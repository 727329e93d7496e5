"""WARC archives: one gzip member per record, written and read by many tasks."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.session import new_work_dir

#: Payloads under this many bytes are always stored in full.
LEAST_REVISIT_BYTES = 1000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, refers_to string, target_uri string, "
           "payload_digest string, payload_bytes long, payload binary, problem string")


def _field(value: str) -> str:
    """A value that cannot end its header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(record: dict, date: str) -> bytes:
    """A WARC record as a gzip member of its own.

    A revisit keeps the response's HTTP header, and so its length, but not
    its payload.
    """
    payload = (record["payload"] or "").encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = record["refers_to"] is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{_field(record['record_id'])}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if record["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_field(record['target_uri'])}")
    if revisit:
        lines += [f"WARC-Refers-To: <{_field(record['refers_to'])}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Member:
    """The bytes of one gzip member, inflated as they are asked for."""

    def __init__(self, stream: BinaryIO, rest: bytes):
        self.stream, self.rest, self.ready = stream, rest, bytearray()
        self.inflate = zlib.decompressobj(31)

    def more(self) -> bool:
        if self.inflate.eof:
            return False
        data = self.rest or self.stream.read(1 << 16)
        if not data:
            raise EOFError("the archive ends within a record")
        self.rest = b""
        self.ready += self.inflate.decompress(data, 1 << 20)
        self.rest = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        seen = 0
        while (at := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self.more():
                raise ValueError("a header has no end")
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self.more():
                raise ValueError("the block is shorter than its Content-Length")
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _read_record(member: _Member) -> dict:
    head = _headers(member.until(b"\r\n\r\n"))
    block = member.take(int(head["content-length"]))
    if member.take(4) != b"\r\n\r\n":
        raise ValueError("the record does not end where its Content-Length says")
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, problem = head["warc-type"], None
    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
    length = int(_headers(http)["content-length"])
    if kind != "revisit" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != length):
        problem = "the payload does not match its digest"
    refers = head.get("warc-refers-to")
    return {"record_id": head["warc-record-id"].strip("<>"), "record_type": kind,
            "refers_to": refers and refers.strip("<>"), "target_uri": head.get("warc-target-uri"),
            "payload_digest": digest, "payload_bytes": length,
            "payload": None if kind == "revisit" else payload, "problem": problem}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Records of an archive in order, holding one at a time.

    A damaged record gives a row with only ``problem``; reading goes on at
    the next gzip member.
    """
    rest = b""
    while rest := rest or stream.read(1 << 16):
        member = _Member(stream, rest)
        try:
            yield _read_record(member)
            while member.more():
                member.ready.clear()
            rest = member.rest
        except (ValueError, KeyError, EOFError, zlib.error) as error:
            yield dict.fromkeys(c.split()[0] for c in RECORDS.split(", ")) | {"problem": str(error)}
            rest = member.rest if member.inflate.eof else rest[1:]
            while (at := rest.find(b"\x1f\x8b\x08")) < 0 and (data := stream.read(1 << 16)):
                rest = rest[-2:] + data
            rest = rest[at:] if at >= 0 else b""


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            for record in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record_bytes(record, date))
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})

    return run


def _read(folder: str):
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds.get(c.split()[0], pa.string())) for c in RECORDS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if size > 4 << 20 or len(rows) >= 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records (record_id, refers_to, target_uri, payload) as archives.

    Every task writes one archive under a new name in ``folder``, a path that
    all executors share.  The returned table lists the archives (name,
    records) of the tasks that finished; what a lost task left is in no list
    and is never read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    (records.select("record_id", "refers_to", "target_uri", "payload")
     .mapInArrow(_write(folder, date), "name string, records long").write.parquet(f"{folder}/list"))
    return records.sparkSession.read.parquet(f"{folder}/list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives, each archive read by one task."""
    return (archives.select("name").repartition(max(1, archives.count()))
            .mapInArrow(_read(folder), RECORDS))


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write a record per page (page_id, url, html) and read the archives back.

    Of pages with equal payloads of at least 1000 bytes the one with the
    largest page_id is stored, the others are revisits of it; smaller ones
    are all stored.  Null html counts as empty.  Rows that repeat the largest
    page_id are stored again; a page without an id revisits, unless no page of
    its group has one.  Returns the fields of the records; ids are
    ``urn:page:<page_id>``.
    """
    rows = (pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("payload"))
            .withColumn("digest", F.sha1(F.encode("payload", "utf-8")))
            .withColumn("large", F.octet_length("payload") >= LEAST_REVISIT_BYTES))
    stored = (rows.where("large").groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("digest").alias("n")).where("n > 1"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    records = (rows.join(stored, (rows["digest"] == stored["digest"]) & rows["large"], "left")
               .select(name("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload",
                       F.when(~F.col("stored").eqNullSafe(F.col("page_id")) & F.col("stored").isNotNull(),
                              name("stored")).alias("refers_to")))
    folder = new_work_dir(spark, "archives")
    return read_archives(write_archives(records, folder), folder)
