"""Web archives (WARC): writing pages and reading archives back in splits.

Every record is a gzip member of its own, as is usual for WARC files, so a file can be read
from the middle. A reading task gets a byte range. It looks for the gzip magic number, takes a
place where the member decodes to a WARC header as the start of a record, and owns the records
that start inside its range, to their ends. Ranges need no index, and no two tasks return the
same record.

Pages with equal payloads are stored once: the first is a ``response``, and the others are
``revisit`` records that refer to it.

Archives of other crawlers can be read too, if every record is a gzip member: their ids are
kept as text, and records that aren't web pages are returned with their own type.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, written
from ledgerwatch.session import shared_root

SPLIT_BYTES = 16_000_000
# A writing task starts a new file when one has reached this size.
FILE_BYTES = 512_000_000
LIST_FILES = 4
_READ_BYTES = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_ID_PREFIX = "urn:page:"
_URI_SIGNS = ":/?#[]@!$&'()*+,;=%~"

RECORDS = (
    "record_id string, page_id long, target_uri string, record_type string, refers_to_record string, refers_to long, "
    "payload_digest string, payload_bytes long"
)
_TYPES = {
    "record_id": pa.string(),
    "page_id": pa.int64(),
    "target_uri": pa.string(),
    "record_type": pa.string(),
    "refers_to_record": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
}


def with_first_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, digest, first_id``: the smallest ``page_id`` with an equal payload.

    ``first_id`` is null where no other page has the payload, or it has fewer than
    ``min_bytes`` bytes.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary"))
    )
    # Counted by length too, so that the join deals both of its sides out anew and Spark can
    # split the rows of a payload that very many pages share.
    firsts = (
        pages.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest", F.octet_length("html").alias("size"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first_id")
    )
    return pages.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", "first_id")


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 100) -> Iterator[dict]:
    """The rows of record batches, of which only a few are Python objects at any time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from batch.slice(start, at_once).to_pylist()


def _record(row: dict, date: str) -> bytes:
    payload = row["html"].encode()
    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
    revisit = row["first_id"] is not None and row["page_id"] != row["first_id"]
    # The headers of the HTTP answer stay in a revisit and tell how long its payload was.
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_ID_PREFIX}{'' if row['page_id'] is None else row['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if row["url"] is not None:
        lines.append(f"WARC-Target-URI: {quote(row['url'], safe=_URI_SIGNS)}")
    if revisit:
        lines.append(f"WARC-Refers-To: <{_ID_PREFIX}{row['first_id']}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    else:
        block += payload
    lines.append(f"Content-Length: {len(block)}")
    data = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    gzip = zlib.compressobj(wbits=31)
    return gzip.compress(data) + gzip.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as archives into ``folder``; returns their ``path, length``.

    The files' names are new for every task attempt, and only those of successful attempts
    are returned, so a task that runs twice does no harm. Null html is an empty payload.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        files: list[tuple[str, int]] = []
        out, name, size = None, "", 0
        for row in _rows(batches):
            if out is None:
                name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            size += out.write(_record(row, date))
            if size >= FILE_BYTES:
                out.close()
                files.append((f"{folder}/{name}", size))
                out = None
        if out is not None:
            out.close()
            files.append((f"{folder}/{name}", size))
        yield pa.RecordBatch.from_pydict(
            {"path": pa.array([f for f, _ in files], pa.string()), "length": pa.array([n for _, n in files], pa.int64())}
        )

    # The list is dealt to a few tasks, so that it doesn't become a file for each archive.
    files = with_first_copies(pages).mapInArrow(write, "path string, length long").repartition(LIST_FILES)
    return written(files, "archives")


def _member(data: bytes, source, complete: bool = True) -> tuple[bytes, bytes]:
    """A gzip member at the start of ``data``: its content, and what follows it.

    ``source`` is read on where ``data`` ends. Without ``complete``, only the first bytes.
    """
    gzip, parts = zlib.decompressobj(wbits=31), []
    if not complete:
        return gzip.decompress(data, 16), b""
    while True:
        parts.append(gzip.decompress(data))
        if gzip.eof:
            return b"".join(parts), gzip.unused_data
        data = source.read(_READ_BYTES)
        if not data:
            raise EOFError("the archive ends within a record")


def _starts_record(data: bytes) -> bool:
    try:
        return _member(data, None, complete=False)[0].startswith(b"WARC/")
    except zlib.error:
        return False


def read_split(source, start: int, end: int) -> Iterator[bytes]:
    """The records that start from ``start`` to before ``end``, as uncompressed bytes."""
    source.seek(start)
    data, position = source.read(_READ_BYTES), start
    while position < end:
        at = data.find(_MAGIC)
        if at < 0 or len(data) - at < 512:
            more = source.read(_READ_BYTES)
            if more:
                skipped = at if at >= 0 else max(0, len(data) - len(_MAGIC) + 1)
                data, position = data[skipped:] + more, position + skipped
                continue
            if at < 0:
                return
        data, position = data[at:], position + at
        if position >= end:
            return
        if not _starts_record(data[:4096]):
            data, position = data[1:], position + 1
            continue
        record, data = _member(data, source)
        position = source.tell() - len(data)
        yield record


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode(errors="replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _bare_id(reference: str | None) -> str | None:
    return None if reference is None else reference.strip("<>")


def _page_id(record_id: str | None) -> int | None:
    number = re.fullmatch(re.escape(_ID_PREFIX) + "(-?[0-9]+)", record_id or "")
    return int(number[1]) if number else None


def parse_record(record: bytes) -> tuple[dict, bytes | None]:
    """A record's columns, and its payload (none for a revisit).

    The payload of an HTTP message is what follows its headers, as stored; that of any other
    record is its whole block.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    payload, http = block[: int(headers["content-length"])], {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        start, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(start)
    record_id, refers_to = _bare_id(headers.get("warc-record-id")), _bare_id(headers.get("warc-refers-to"))
    if headers["warc-type"] == "revisit":
        length = http.get("content-length", "")
        digest, size = headers.get("warc-payload-digest"), int(length) if length.isdecimal() else None
        digest, payload = digest and digest.removeprefix("sha1:"), None
    else:
        digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    row = {
        "record_id": record_id,
        "page_id": _page_id(record_id),
        "target_uri": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "refers_to_record": refers_to,
        "refers_to": _page_id(refers_to),
        "payload_digest": digest,
        "payload_bytes": size,
    }
    return row, payload


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` of the compressed archives in ``folder`` and below it."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true")
    return files.load(folder).select("path", "length")


def read_archives(files: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of archives, given by ``path`` and ``length``, read in byte ranges.

    Returns the columns of ``RECORDS`` and, if asked for, ``payload`` (null for revisits).
    Digest and size are those of the full payload: computed where it is stored, and for
    revisits as recorded, null where they aren't. ``page_id`` and ``refers_to`` are null for
    records that ``write_archives`` didn't write; ``record_id`` and ``refers_to_record`` name
    any record. No archives give no rows.
    """
    splits = files.select(
        "path", "length", F.explode(F.expr(f"sequence(0L, greatest(length - 1, 0L), {split_bytes}L)")).alias("start")
    )
    # Small archives share a task.
    tasks = math.ceil((files.agg(F.sum("length")).first()[0] or 0) / split_bytes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(split["path"])
                with store.open_input_file(path) as source:
                    rows, size = [], 0
                    end = min(split["start"] + split_bytes, split["length"])
                    for record in read_split(source, split["start"], end):
                        row, payload = parse_record(record)
                        rows.append({**row, "payload": payload} if with_payload else row)
                        size += len(record)
                        if size >= _READ_BYTES * 8:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    schema = pa.schema({**_TYPES, "payload": pa.binary()} if with_payload else _TYPES)

    def _batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(max(1, tasks)).mapInArrow(read, RECORDS + ", payload binary" * with_payload)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` into a new folder of archives; returns the archives' ``path, length``."""
    folder = f"{shared_root(pages.sparkSession)}/ledgerwatch/archives/{uuid.uuid4().hex}"
    return write_archives(pages, folder)


def archive_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the archives back: one row per record."""
    records = read_archives(archive_pages(read_corpus(spark, folder, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")
