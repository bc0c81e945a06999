"""WARC archives compressed record by record with a shared Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from a
bounded sample of the records; then every record is a Zstandard frame of its
own, so single records can be read by offset and small ones still compress
well. Of records with equal payloads only the one with the smallest id is
stored; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import join_hot, table
from starforge.session import arrow_filesystem, fresh_dir, qualified

#: Magic number of the skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
MANIFEST = "manifest"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass(frozen=True)
class _Page:
    """A row to archive; ``refers_to`` and ``first_url`` name the page that a revisit repeats."""

    page_id: int | None
    url: str | None
    payload: bytes
    refers_to: int | None = None
    first_url: str | None = None
    revisit: bool = False


def _uri(url: str | None) -> str:
    return (url or "").replace("\r", "%0D").replace("\n", "%0A")


def _record(page: _Page, name: str, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP head, with the length of the payload, but not the payload.

    ``name`` is unique to the record. Page ids have fields of their own, as rows may repeat them.
    """
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}\r\n\r\n".encode()
    block = head if page.revisit else head + page.payload
    number = lambda n: "" if n is None else str(n)
    repeats = [
        f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To-Target-URI: {_uri(page.first_url)}", f"WARC-Refers-To-Date: {date}",
        f"Page-Refers-To: {number(page.refers_to)}",
    ]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if page.revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_uri(page.url)}",
        f"WARC-Payload-Digest: sha1:{digest(page.payload)}",
        f"Page-ID: {number(page.page_id)}",
        "Content-Type: application/http; msgtype=response",
        *(repeats if page.revisit else []),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes], most: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary, or for too few records their plain text, which Zstandard takes as well."""
    import zstandard

    try:
        return zstandard.train_dictionary(most, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-most:] or b"WARC/1.1\r\n"


def write_archive(out, records: Iterator[bytes]) -> None:
    """Write the dictionary frame and one frame per record to a binary file."""
    import zstandard

    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if len(first) == SAMPLE_RECORDS or size >= SAMPLE_BYTES:
            break
    words = build_dictionary(first)
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
    press = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words), level=3)
    for part in (first, records):
        for record in part:
            out.write(press.compress(record))


def read_archive(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, held one record at a time."""
    import zstandard

    magic, size = struct.unpack("<II", source.read(8).ljust(8, b"\0"))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    words = zstandard.ZstdCompressionDict(source.read(size))
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(source, read_across_frames=True), 1 << 18)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``folder``.

    A null html is an empty payload. Of equal payloads of at least
    ``min_payload`` bytes, the rows with the smallest page_id are responses,
    repeated rows included; a null id counts as the largest.

    The table ``manifest`` in the folder names the archives that count. Each
    attempt at a task writes files of its own, and Spark commits the names of
    one attempt only, so a task that is run again neither loses nor repeats
    records. Files that a lost attempt left behind are not in the manifest.
    """
    target, date = qualified(pages.sparkSession, folder), dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.xxhash64(payload).alias("_content"), F.sha1(payload).alias("_sha1"))
    first = rows.where(F.octet_length("html") >= min_payload).groupBy("_sha1", "_content").agg(
        F.min("page_id").alias("_first"), F.min_by("url", "page_id").alias("_first_url"), F.count("*").alias("_n")
    )
    first = first.where("_n > 1").select("_content", "_sha1", "_first", "_first_url", F.lit(True).alias("_shared"))
    found = join_hot(rows, first, "_content", also=["_sha1"]).select("page_id", "url", "html", "_first", "_first_url", "_shared")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = arrow_filesystem(target)
        files.create_dir(base)
        task, names = TaskContext.get(), []
        rows = (_record(page, f"{target}/{task.partitionId()}/{i}", date) for i, page in enumerate(_pages(batches)))
        for row in rows:
            names.append(f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{len(names):04d}.warc.zst")
            with files.open_output_stream(f"{base}/{names[-1]}", compression=None) as out:
                write_archive(out, _bounded(row, rows, archive_bytes))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    found.mapInArrow(run, "archive string").write.parquet(f"{target}/{MANIFEST}")


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    for batch in batches:
        for page_id, url, html, first, first_url, shared in zip(*(c.to_pylist() for c in batch.columns)):
            revisit = bool(shared) and first is not None and page_id != first
            yield _Page(page_id, url, html.encode("utf-8", "surrogatepass"), first, first_url, revisit)


def _bounded(first: bytes, rest: Iterator[bytes], most: int) -> Iterator[bytes]:
    yield first
    size = len(first)
    while size < most and (record := next(rest, None)) is not None:
        size += len(record)
        yield record


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives in a folder's manifest: page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload.

    The payload of a response is checked against its digest; a revisit has none.
    Each archive is a task of its own, which streams the file.
    """
    archives = spark.read.parquet(f"{folder}/{MANIFEST}")
    base = qualified(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = arrow_filesystem(base)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                held, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as source:
                    for fields, block in read_archive(source):
                        held.append(_parsed(fields, block))
                        size += len(block)
                        if len(held) == 500 or size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_digest": pa.string(),
             "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    schema = pa.schema(list(kinds.items()))
    return archives.repartition(max(1, archives.count())).mapInArrow(run, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")


def _parsed(fields: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name)) else None
    response, expected = fields["WARC-Type"] == "response", fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and digest(payload) != expected:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    size = int(next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
    return {
        "page_id": number("Page-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_digest": expected,
        "payload_bytes": size, "refers_to": number("Page-Refers-To"), "payload": payload if response else None,
    }


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table in the shared work folder and report what the archives hold."""
    archives = fresh_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
