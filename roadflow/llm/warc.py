"""Write payloads as WARC archives and read them back as a table of chunks.

A payload longer than ``CHUNK_BYTES`` is written as a segmented record: a
first record and continuations, one row each.  Neither side holds more than a
chunk of the archive at a time; digests are carried from chunk to chunk.  Equal
payloads are stored once, and later records revisit the first.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import new_scratch

CHUNK_BYTES = 1 << 20
VERSION = "WARC/1.1\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CHUNKS = (
    "record string, key long, chunk int, last boolean, record_type string, refers_to long, declared string, payload_bytes long, data binary"
)
_RECORDS = "key long, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean"


_CHUNK_SCHEMA = pa.schema([
    ("record", pa.string()), ("key", pa.int64()), ("chunk", pa.int32()), ("last", pa.bool_()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("declared", pa.string()), ("payload_bytes", pa.int64()), ("data", pa.binary()),
])


def _batched(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows that end in their bytes as record batches of about ``most_bytes``."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 256
        if size >= most_bytes:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def first_copies(payloads: DataFrame) -> DataFrame:
    """Add ``sha1`` and ``first_key``, the smallest key of all rows with an equal payload; null payloads are empty."""
    payloads = payloads.withColumn("payload", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")))
    payloads = payloads.withColumn("sha1", F.sha1("payload"))
    keys = payloads.groupBy(F.col("sha1").alias("_sha1")).agg(F.min("key").alias("first_key"), F.count("*").alias("_n"))
    # Only copies need the smallest key of their group; their number doesn't count payloads that occur once.
    again = keys.filter("_n > 1").drop("_n")
    joined = payloads.join(again, F.col("sha1") == F.col("_sha1"), "left").drop("_sha1")
    return joined.withColumn("first_key", F.coalesce("first_key", "key"))


def _records(archive: str, date: str, chunk_bytes: int):
    """Rows with a payload to WARC records, one for each chunk, without the version line and archive id."""
    def record(key: int | str, kind: str, url: str, headers: list[str], block: bytes, chunk: int) -> bytes:
        name = f"<urn:roadflow:{archive}:{key}:{chunk}>"
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", f"WARC-Date: {date}", f"WARC-Target-URI: {url}", *headers,
                 f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n"

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        for batch in batches:
            for row in range(batch.num_rows):
                key, url, sha1, first, payload = (batch.column(i)[row] for i in range(5))
                key, first = key.as_py(), first.as_py()
                own = uuid.uuid4().hex if key is None else key
                data, url = memoryview(payload.as_buffer()), re.sub(r"\s", "%20", url.as_py() or "about:blank")
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                about = [f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(data)}"]
                about += [] if key is None else [f"X-Key: {key}"]
                if first != key:
                    about += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                              f"WARC-Refers-To: <urn:roadflow:{archive}:{first}:1>", "Content-Type: application/http;msgtype=response"]
                    yield (record(own, "revisit", url, about, HTTP_HEAD, 1),)
                    continue
                stops = range(0, max(len(data), 1), chunk_bytes)
                for number, start in enumerate(stops, 1):
                    block, more = bytes(data[start : start + chunk_bytes]), []
                    if len(stops) > 1:
                        more.append(f"WARC-Segment-Number: {number}")
                    if number > 1:
                        more.append(f"WARC-Segment-Origin-ID: <urn:roadflow:{archive}:{own}:1>")
                    if number == len(stops) > 1:
                        more.append(f"WARC-Segment-Total-Length: {len(HTTP_HEAD) + len(data)}")
                    if number == 1:
                        more.append("Content-Type: application/http;msgtype=response")
                        block = HTTP_HEAD + block
                    yield (record(own, "response" if number == 1 else "continuation", url, about + more, block, number),)

    return lambda batches: _batched(records(batches), pa.schema([("value", pa.binary())]))


def write_archive(payloads: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> str:
    """Write rows (key, url, payload) as WARC files into the new folder ``folder``; returns the archive's id.

    Keys are unique, but any number of rows may have none; these are records of their own too.
    """
    archive, date = str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = first_copies(payloads.select("key", "url", "payload")).select("key", "url", "sha1", "first_key", "payload")
    start = f"{VERSION}WARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"
    records = rows.mapInArrow(_records(archive, date, chunk_bytes), "value binary")
    records = records.select(F.concat(F.lit(start.encode()), "value").cast("string").alias("value"))
    about = "software: roadflow\r\nformat: WARC File Format 1.1\r\n"
    info = (f"{VERSION}WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{archive}>\r\nWARC-Date: {date}\r\n"
            f"Content-Type: application/warc-fields\r\nContent-Length: {len(about)}\r\n\r\n{about}\r\n")
    records.write.option("lineSep", "\r\n").option("compression", "gzip").text(f"{folder}/records")
    payloads.sparkSession.createDataFrame([(info,)], "value string").write.option("lineSep", "\r\n").option("compression", "gzip").text(f"{folder}/info")
    return archive


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the chunk table, from the text of each record."""
    for batch in batches:
        for value in batch.column(0):
            raw = memoryview(value.as_buffer())
            if not len(raw):
                continue
            text = bytes(raw[: 1 << 16])
            end = text.find(b"\r\n\r\n")
            if end < 0:
                text = bytes(raw)
                end = text.index(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in text[:end].decode().split("\r\n"))
            block = raw[end + 4 : end + 4 + int(headers["Content-Length"])]
            number = int(headers.get("WARC-Segment-Number", 1))
            if number == 1:
                block = block[len(HTTP_HEAD) :]
            kind = headers["WARC-Type"]
            first = re.search(r":(-?\d+):1>$", headers.get("WARC-Refers-To", ""))
            yield (
                headers["WARC-Record-ID"].rpartition(":")[0], int(headers["X-Key"]) if "X-Key" in headers else None, number,
                ("WARC-Segment-Number" in headers) == ("WARC-Segment-Total-Length" in headers),
                "revisit" if kind == "revisit" else "response", int(first[1]) if first else None,
                headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["X-Payload-Length"]), bytes(block),
            )


def read_chunks(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """The archive's chunk table: one row for each record or segment, with its part of the payload.

    Each file holds the records of one task and is read as a stream.  A record
    starts with the version line and the archive's random id, which no payload holds.
    """
    start = f"{VERSION}WARC-Warcinfo-ID: <urn:uuid:{archive}>\r\n"
    lines = spark.read.option("lineSep", start).text(f"{folder}/records")
    return lines.select(F.col("value").cast("binary")).mapInArrow(
        lambda batches: _batched(_parsed(batches), _CHUNK_SCHEMA), _CHUNKS)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks, in order within each record, to one row for each record."""
    digest, size = hashlib.sha1(), 0
    for batch in batches:
        done = []
        for row in range(batch.num_rows):
            if batch.column("chunk")[row].as_py() == 1:
                digest, size = hashlib.sha1(), 0
            part = batch.column("data")[row].as_buffer()
            digest.update(part)
            size += part.size
            if batch.column("last")[row].as_py():
                key, kind, first, declared, length = (
                    batch.column(c)[row].as_py() for c in ("key", "record_type", "refers_to", "declared", "payload_bytes"))
                found = base64.b32encode(digest.digest()).decode()
                if kind == "revisit":
                    done.append((key, length, declared, kind, first, size == 0))
                else:
                    done.append((key, size, found, kind, first, found == declared and size == length))
        if done:
            columns = list(zip(*done))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_())
            names = ["key", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def read_records(chunks: DataFrame) -> DataFrame:
    """One row for each record with the size and digest of its whole payload, and whether both are as declared."""
    single = (F.col("chunk") == 1) & F.col("last")
    parts = chunks.filter(~single)
    parts = parts.repartition("record").sortWithinPartitions("record", "chunk")
    return chunks.filter(single).mapInArrow(_fold, _RECORDS).unionAll(parts.mapInArrow(_fold, _RECORDS))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the html of all pages and report the records read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    target = new_scratch(spark)
    archive = write_archive(pages.select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload")), target)
    return read_records(read_chunks(spark, target, archive)).withColumnRenamed("key", "page_id")
