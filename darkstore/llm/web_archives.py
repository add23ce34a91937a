"""Web archives in ZIP packages: written from pages, read back by ranges.

A package is a ZIP file whose members are stored without compression: WARC records,
each compressed on its own, and an index of their places. A reader finds the members
through the ZIP's directory at its end (also beyond 4 GB), takes the records' places from
the index, and reads ranges of the package; nothing is unpacked, and one large package is
read by many tasks. Files are opened through Arrow's file systems (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkstore.llm.scratch import Scratch

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_RANGE_BYTES = 8 << 20


# Writing

def write_packages(pages: DataFrame, folder: str, revisit_from: int = 1000) -> DataFrame:
    """Write every page as a WARC record; returns ``path`` and ``records`` of each package.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: an empty payload). Of pages with
    equal payloads of ``revisit_from`` bytes or more, the one with the largest id is a
    response and the others are revisits of it, without a payload of their own. Each task
    writes one package under a name of its own; a repeated task leaves a file that no
    returned row names.
    """
    scratch = Scratch(pages.sparkSession, "web-archives")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= revisit_from, F.sha1("payload")))
    sums = rows.where("digest is not null").select("page_id", "digest")
    first = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = scratch.write(sums.join(first, "digest").where("page_id < refers_to")
                             .select("page_id", "digest", "refers_to").distinct(), "revisits")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        system, path = _open(f"{folder}/{uuid.uuid4().hex}.wacz")
        index, at = [], 0
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as member:
                while batch is not None:
                    for page, url, body, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        data = _packed(record(page, url, body, refers_to, date))
                        member.write(data)
                        index.append((at, len(data)))
                        at += len(data)
                    batch = next(batches, None)
            with package.open(INDEX, "w", force_zip64=True) as member:
                for offset, length in index:
                    member.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
        yield pa.RecordBatch.from_arrays([pa.array([path_of(folder, path)]), pa.array([len(index)])], names=["path", "records"])

    # An id may occur with several payloads, each with revisits of its own.
    joined = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    return scratch.write(joined.mapInArrow(run, "path string, records bigint"), "packages")


def record(page: int | None, url: str | None, body: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the full payload's length, but not the payload."""
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        body = b""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(http) + len(body)}\r\n\r\n".encode() + http + body + b"\r\n\r\n"


def _packed(data: bytes) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


# Reading

def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """The WARC records of the packages named in the column ``path``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1), both of the full payload also for revisits, and, with
    ``with_payload``, ``payload`` (null for revisits). A payload that doesn't match its
    recorded digest raises an error, and so does a package that is cut off.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = _open(path)
                with system.open_input_file(place) as file:
                    found = list(record_ranges(file))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(found), type=pa.string()), pa.array([a for a, _ in found], type=pa.int64()),
                     pa.array([b for _, b in found], type=pa.int64())], names=["path", "start", "end"])

    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string" \
        + ", payload binary" * with_payload

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, place = _open(path)
                with system.open_input_file(place) as file:
                    rows = [parse(data)[:len(names)] for data in unpack(_read(file, start, end))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=False)], names=names)

    scratch = Scratch(packages.sparkSession, "archive-ranges")
    places = scratch.write(packages.select("path").mapInArrow(ranges, "path string, start bigint, end bigint"), "ranges")
    # The rows are tiny, what they stand for isn't: a fixed number keeps them from being put together.
    tasks = min(places.count(), 8 * packages.sparkSession.sparkContext.defaultParallelism)
    return places.repartition(max(1, tasks)).mapInArrow(records, schema)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and end of every stored member of a ZIP file, from its directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = _read(file, tail_at, size)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory: the file is cut off or no ZIP file")
    count, length, offset = struct.unpack("<H2I", tail[end + 10:end + 20])
    if 0xFFFF in (count,) or 0xFFFFFFFF in (length, offset):
        locator = _read(file, tail_at + end - 20, tail_at + end)
        if locator[:4] != b"PK\6\7":
            raise ValueError("the ZIP64 directory is missing")
        at = struct.unpack("<Q", locator[8:16])[0]
        count, length, offset = struct.unpack("<3Q", _read(file, at + 32, at + 56))
    directory, found, at = _read(file, offset, offset + length), {}, 0
    for _ in range(count):
        if directory[at:at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        method = struct.unpack("<H", directory[at + 10:at + 12])[0]
        packed, full, name, extra, comment = struct.unpack("<2I3H", directory[at + 20:at + 34])
        start = struct.unpack("<I", directory[at + 42:at + 46])[0]
        title = directory[at + 46:at + 46 + name].decode()
        more = directory[at + 46 + name:at + 46 + name + extra]
        while len(more) >= 4:
            kind, n = struct.unpack("<2H", more[:4])
            if kind == 1:  # the fields that don't fit in 32 bits, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", more[4:4 + n // 8 * 8]))
                full, packed, start = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, start))
            more = more[4 + n:]
        if method == 0:
            # The lengths of name and extra field can differ in the member's own header.
            own = struct.unpack("<2H", _read(file, start + 26, start + 30))
            found[title] = start + 30 + sum(own), start + 30 + sum(own) + packed
        at += 46 + name + extra + comment
    return found


def record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Ranges of about 8 MB that hold whole records; a member without an index is one range."""
    found = members(file)
    indexed = {}
    if INDEX in found:
        indexed[ARCHIVE] = [json.loads(line) for line in _read(file, *found[INDEX]).splitlines()]
    for name, (start, end) in found.items():
        if not name.startswith("archive/") or start == end:
            continue
        if name not in indexed:
            yield start, end
            continue
        begin = stop = start
        for entry in indexed[name]:
            if stop - begin >= _RANGE_BYTES:
                yield begin, stop
                begin = stop
            stop = start + entry["offset"] + entry["length"]
        yield begin, stop


def unpack(data: bytes) -> Iterator[bytes]:
    """The records in a range, each a gzip member of its own."""
    at, step = 0, 1 << 16
    while at < len(data):
        opener, parts = zlib.decompressobj(wbits=31), []
        while not opener.eof:
            if at >= len(data):
                raise ValueError("a record is cut off")
            parts.append(opener.decompress(data[at:at + step]))
            at += step
        at = min(at, len(data)) - len(opener.unused_data)
        yield b"".join(parts)


def parse(data: bytes) -> tuple:
    """Page, URL, type, referred page, payload length, payload digest and payload of a record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page = lambda name: int(x) if (x := fields[name][10:-1]) != "None" else None
    if fields["WARC-Type"] == "revisit":
        length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), "revisit", page("WARC-Refers-To"), length, digest, None
    if hashlib.sha1(body).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], None, len(body), digest, body


def _read(file: pa.NativeFile, start: int, end: int) -> bytes:
    data = file.read_at(end - start, start)
    if len(data) != end - start:
        raise ValueError("the file is cut off")
    return data


def _open(path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path or URI."""
    scheme, separator, rest = path.partition("://")
    if not separator:
        scheme, rest = "file", path.removeprefix("file:")
    return FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


def path_of(folder: str, path: str) -> str:
    """The package's full name, in the folder's own notation."""
    return f"{folder}/{path.rpartition('/')[2]}"


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all of ``pages`` and read the archives back."""
    scratch = Scratch(spark, "page-archives")
    packages = write_packages(spark.read.parquet(f"{folder}/pages.parquet"), scratch.path("packages"))
    return read_packages(packages, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
