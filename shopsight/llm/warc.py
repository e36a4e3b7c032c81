"""Dictionary-compressed web archives (WARC 1.1 in Zstandard).

Each file starts with a skippable frame that holds a Zstandard dictionary built from
the file's own records; every record is then a frame of its own, so a reader can start
at any record once it has the dictionary.  Files are written by Spark's text writer,
which commits whole files only and works with any file system: the line separator is
an empty skippable frame, which every Zstandard reader passes over.

Records with equal payloads are stored once: the one with the largest id as a response
and the others as revisits that refer to it.  Payloads below ``min_shared`` bytes are
all stored as responses.

Rules for odd rows: a page without an id is always a response, and so is each row of a
repeated id that others refer to; a null payload is an empty one; a null address is written as an
empty header; equal payloads under different addresses still share one response; a
table without rows gives an archive without records.  Extra columns are ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
FILE_BYTES = 16 << 20
READ_BYTES = 16 << 10
LEVEL = 6
URN = "urn:page:"
DATE = "1970-01-01T00:00:00Z"


def _record(page_id: str | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """One archive record; a revisit holds the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{URN}{page_id or ''}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{URN}{refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary built from the records; the records' own start if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(r[:1024] for r in records[:16])


def _compressed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The frames of one file: its dictionary, then a frame for each record.

    The first records, up to ``SAMPLE_BYTES``, wait until the dictionary is built from them.
    """
    waiting: list[bytes] = []
    size = 0
    compressor = None

    def opened() -> tuple[zstandard.ZstdCompressor, bytes]:
        data = _dictionary(waiting)
        frame = struct.pack("<II", DICTIONARY_FRAME, len(data)) + data
        dictionary = zstandard.ZstdCompressionDict(data)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True), frame

    for batch in batches:
        frames = []
        for page_id, url, payload, n, digest, to in zip(
            batch["page_id"], batch["url"], batch["payload"], batch["payload_bytes"], batch["digest"], batch["refers_to"], strict=True
        ):
            record = _record(page_id, url, payload, n, digest, to)
            if compressor:
                frames.append(compressor.compress(record))
                continue
            waiting.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                compressor, head = opened()
                frames += [head, *map(compressor.compress, waiting)]
                waiting = []
        yield pd.DataFrame({"frame": frames})
    if waiting:
        compressor, head = opened()
        yield pd.DataFrame({"frame": [head, *map(compressor.compress, waiting)]})


def write_archive(pages: DataFrame, path: str, min_shared: int = 1000, file_bytes: int = FILE_BYTES) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of every page under ``path``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        "page_id",
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("digest"),
    )
    shared = (
        records.filter(F.col("payload_bytes") >= min_shared)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_as"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    total = records.agg(F.sum("payload_bytes")).first()[0] or 0
    marked = records.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.col("stored_as") != F.col("page_id"), F.col("stored_as"))
    )
    sent = marked.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    # Ids go to Python as text: whole numbers beside nulls would become inexact there.
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    files = sent.drop("stored_as").repartition(total // file_bytes + 1, "page_id").withColumns(ids)
    frames = files.mapInPandas(_compressed, "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(path)


def _frames(data: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive file."""
    view = memoryview(data)
    at = 0
    decompressor = None
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME:
                dictionary = zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size]))
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
            continue
        frame = (decompressor or zstandard.ZstdDecompressor()).decompressobj()
        parts = []
        while not frame.eof and at < len(data):
            parts.append(frame.decompress(view[at : at + READ_BYTES]))
            at = min(at + READ_BYTES, len(data)) - len(frame.unused_data)
        yield b"".join(parts)


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for record in _frames(content):
                head, _, rest = record.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = rest[: int(fields["Content-Length"])]
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.rpartition(b"Content-Length: ")[2])
                page_id, to = (fields.get(f"WARC-{f}", "")[len(URN) + 1 : -1] or None for f in ("Record-ID", "Refers-To"))
                rows.append((
                    page_id,
                    fields["WARC-Target-URI"],
                    fields["WARC-Type"],
                    to,
                    size,
                    fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    None if to else payload,
                ))
                if len(rows) == 500:
                    yield _frame_of(rows)
                    rows = []
            yield _frame_of(rows)


def _frame_of(rows: list[tuple]) -> pd.DataFrame:
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pd.DataFrame(rows, columns=names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files under ``path``; revisits have no payload of their own."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    records = files.select("content").mapInPandas(
        _parsed,
        "page_id string, url string, record_type string, refers_to string, payload_bytes long, "
        "payload_digest string, payload binary",
    )
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
