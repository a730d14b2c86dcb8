"""Web archives as chunked record tables.

An archive is a Parquet table of byte chunks. The chunks of a record, in order, are a WARC 1.1
record; the records one after another are a WARC file. A large payload becomes many rows of
bounded size, each with the SHA-1 digest of the payload up to there, so a reader checks and
consumes it piece by piece. Of pages with equal payloads one is stored, the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.plans.common import load
from estately.session import new_run_dir, ship_package

CHUNK_BYTES = 1 << 20
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = "record string, chunk int, last boolean, digest binary, data binary"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")
_END = b"\r\n\r\n"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_chunks(page_id: int | None, url: str | None, payload: memoryview, digest: str,
                  refers_to: int | None, date: str, size: int) -> Iterator[tuple]:
    """The chunks of one record: (number, last, digest so far, bytes)."""
    revisit = refers_to is not None
    length = len(HTTP) + (0 if revisit else len(payload))
    address = (url or "urn:unknown").replace("\r", "%0D").replace("\n", "%0A")
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date),
              ("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("X-Payload-Length", len(payload))]
    if revisit:
        fields += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", length)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    head = head.encode() + HTTP
    stored = payload[:0] if revisit else payload
    running = hashlib.sha1()
    for number, at in enumerate(range(0, max(len(stored), 1), size)):
        part, last = stored[at:at + size], at + size >= len(stored)
        running.update(part)
        yield number, last, running.digest(), b"".join([b"" if number else head, part, _END * last])


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
                  payload: str = "html", least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES,
                  date: str = DATE) -> None:
    """Write one record per row of ``pages`` to the archive table ``path``.

    Of rows whose payloads are equal and have ``least_bytes`` or more, that with the least
    ``page_id`` is stored as a response and the others as revisits of it. A null payload is an
    empty one. Rows without an id, and rows that repeat the id of the response, are responses.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                         F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    digests = pages.select("page_id", F.sha1("payload").alias("sha1"),
                           F.octet_length("payload").alias("n"))
    firsts = (digests.where(F.col("n") >= least_bytes).groupBy("sha1")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("rows")).where("rows > 1"))
    revisits = (digests.join(firsts, "sha1").where((F.col("n") >= least_bytes) & (F.col("page_id") > F.col("first")))
                .select("page_id", F.col("sha1").alias("same"), "first").distinct())
    rows = (pages.withColumn("sha1", F.sha1("payload")).join(revisits, "page_id", "left")
            .select("page_id", "url", "payload", "sha1", F.expr("if(same = sha1, first, null)").alias("first")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record", "chunk", "last", "digest", "data"]
        kinds = [pa.string(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
        out, held = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names=names)

        for rows in batches:
            ids, urls, sha1, firsts = (rows[c].to_pylist() for c in ("page_id", "url", "sha1", "first"))
            for k, body in enumerate(rows["payload"]):
                digest = base64.b32encode(bytes.fromhex(sha1[k])).decode()
                payload = memoryview(body.as_buffer())
                for chunk in record_chunks(ids[k], urls[k], payload, digest, firsts[k], date, chunk_bytes):
                    out.append((_record_id(ids[k]) + sha1[k], *chunk))
                    held += len(chunk[-1])
                    if held >= 4 * chunk_bytes:
                        yield batch()
                        out, held = [], 0
        if out:
            yield batch()

    rows.mapInArrow(records, CHUNKS).write.parquet(path)


class Reader:
    """Reads one record from its chunks, without holding more than one of them."""

    def __init__(self, data: bytes):
        head, _, rest = data.partition(_END)
        version, *lines = head.decode().split("\r\n")
        if version != "WARC/1.1":
            raise ValueError(f"not a WARC record: {version[:40]}")
        self.fields = dict(line.split(": ", 1) for line in lines)
        http, _, rest = rest.partition(_END)
        self.left = int(self.fields["Content-Length"]) - len(http) - len(_END)
        self.digest = hashlib.sha1()
        self.first = rest

    def add(self, data: bytes, so_far: bytes) -> None:
        part = memoryview(data)[:self.left]
        self.left -= len(part)
        self.digest.update(part)
        if self.digest.digest() != so_far:
            raise ValueError(f"damaged or missing chunk in {self.fields['WARC-Record-ID']}")

    def record(self) -> tuple:
        kind, digest = self.fields["WARC-Type"], self.fields["WARC-Payload-Digest"].removeprefix("sha1:")
        whole = kind == "revisit" or base64.b32encode(self.digest.digest()).decode() == digest
        if self.left or not whole:
            raise ValueError(f"incomplete record {self.fields['WARC-Record-ID']}")
        return (_page_id(self.fields["WARC-Record-ID"]), int(self.fields["X-Payload-Length"]), digest,
                kind, _page_id(self.fields.get("WARC-Refers-To")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of an archive table: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and, for revisits, the page ``refers_to``.

    Every stored payload is read and checked. Only records of several chunks are shuffled.
    """
    ship_package(spark)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for rows in batches:
            out = []
            for number, last, digest, data in zip(*(rows[c].to_pylist() for c in
                                                    ("chunk", "last", "digest", "data"))):
                if number == 0:
                    reader = Reader(data)
                    data = reader.first
                reader.add(data, digest)
                if last:
                    out.append(reader.record())
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)],
                                                 names=names)

    table = spark.read.parquet(path)
    single = (F.col("chunk") == 0) & F.col("last")
    columns = ["chunk", "last", "digest", "data"]
    large = table.where(~single).repartition("record").sortWithinPartitions("record", "chunk")
    return (table.where(single).select(columns).mapInArrow(records, RECORDS)
            .union(large.select(columns).mapInArrow(records, RECORDS)))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages in the session's shared folder and list the records read back."""
    path = new_run_dir(spark, "archive")
    write_archive(load(spark, data_dir, "pages"), path)
    return read_archive(spark, path)
