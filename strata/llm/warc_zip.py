"""Web pages as WARC records inside ZIP packages, written and read without unpacking.

A package holds ``archive/data.warc.gz``, one compressed member per record, and
``indexes/index.cdx``, a line per record with its place. Both are stored, not compressed
again, so a record is a byte range of the package. The reader parses the package's central
directory, the ZIP64 one included, finds archive and index, and reads record after record
by range.

Packages lie in a folder that every executor reaches: a local or mounted path, or an
address that Arrow's file systems know (s3, gs, hdfs and others).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.context import materialize, ship_library, work_dir
from strata.plans.common import read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Records that one package holds at most, so that its parts stay small and spread well.
RECORDS = 4_096
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of an address, and the path in it."""
    return pafs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, headers: dict[str, str], body: bytes) -> bytes:
    """One WARC record as a compressed member of its own."""
    lines = {"WARC-Type": kind, "WARC-Date": "2026-01-01T00:00:00Z", **headers, "Content-Length": str(len(body))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n", 3, mtime=0)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of a record."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


# --- reading a package ----------------------------------------------------------------


def read_range(file, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """``name: (start, length)`` of every stored member's data, from the central directory."""
    tail_at = max(0, size - 65_557)  # the end record, its longest comment and a ZIP64 locator
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = read_range(file, tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        at = struct.unpack_from("<Q", locator, 8)[0]
        length, start = struct.unpack_from("<QQ", read_range(file, at, 56), 40)
    directory, at, found = read_range(file, start, length), 0, {}
    while at < len(directory):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name_n, extra_n, comment_n = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            tag, n = struct.unpack_from("<HH", extra)
            if tag == 1:  # 64-bit values, only of the fields that are full
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            name_here, extra_here = struct.unpack("<HH", read_range(file, header + 26, 4))
            found[name] = (header + 30 + name_here + extra_here, packed)
        at += 46 + name_n + extra_n + comment_n
    return found


def records(file, size: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records that a package's index lists, each read by its range."""
    members = stored_members(file, size)
    base, _ = members[ARCHIVE]
    for line in read_range(file, *members[INDEX]).decode().splitlines():
        start, length = map(int, line.split(" ")[-2:])
        yield parse_record(read_range(file, base + start, length))


# --- with Spark -----------------------------------------------------------------------


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, html, refers_to, revisit`` for every row of ``pages``. ``refers_to`` is
    the smallest ``page_id`` with the same payload, if others of ``least_bytes`` or more have
    it too; all of them but one row with that id are revisits.

    Pages without an id repeat a page with one, but are never referred to.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("payload_sha1"))
    keys = pages.select("page_id", F.sha1(payload.cast("binary")).alias("repeated_sha1"), F.octet_length(payload).alias("bytes"))
    first = (keys.filter(F.col("bytes") >= least_bytes).groupBy("repeated_sha1", "page_id").agg(F.count("*").alias("rows"))
             .groupBy("repeated_sha1").agg(F.min("page_id").alias("refers_to"), F.min_by("rows", "page_id").alias("firsts"), F.sum("rows").alias("n"))
             .filter((F.col("n") > 1) & F.col("refers_to").isNotNull()).drop("n"))
    known = hashed.join(first, F.col("payload_sha1") == F.col("repeated_sha1"), "left")
    own = F.coalesce(F.col("page_id") == F.col("refers_to"), F.lit(False))
    # Only where the first page's row itself repeats must its rows meet to choose one.
    tied = own & (F.col("firsts") > 1)
    order = Window.partitionBy("page_id", "payload_sha1").orderBy("url")
    columns = ("page_id", "url", "html", "refers_to", "revisit")
    chosen = known.filter(tied).withColumn("revisit", F.row_number().over(order) > 1).select(*columns)
    return known.filter(~F.coalesce(tied, F.lit(False))).withColumn("revisit", F.col("refers_to").isNotNull() & ~own).select(*columns).union(chosen)


def write_packages(pages: DataFrame, folder: str, per_package: int = RECORDS) -> DataFrame:
    """Writes ``pages`` as ``mark_revisits`` gives them and returns ``name, size, records``.

    A task writes packages under names of its own attempt; only those of finished tasks are
    in the result, so a lost executor leaves no half package there.
    """
    ship_library(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        names = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}"
        rows = (r for b in batches for r in zip(*(b.column(i) for i in range(5))))
        number, more = 0, True
        while more:
            data, index = io.BytesIO(), []
            for page, url, html, refers, revisit in (tuple(x.as_py() for x in r) for r in rows):
                payload = html.encode()
                headers = {"WARC-Record-ID": f"<urn:page:{'' if page is None else page}>", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
                if url:
                    headers["WARC-Target-URI"] = "".join(url.split())
                if revisit:
                    headers |= {"WARC-Refers-To": f"<urn:page:{refers}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                member = record("revisit" if revisit else "response", headers, _HTTP.format(len(payload)).encode() + (b"" if revisit else payload))
                index.append(f"{'' if page is None else page} {data.tell()} {len(member)}")
                data.write(member)
                if len(index) == per_package:
                    break
            more = len(index) == per_package
            if index:
                path = f"{root}/{names}-{number:04d}.zip"
                with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                    package.writestr(ARCHIVE, data.getbuffer())
                    package.writestr(INDEX, "\n".join(index))
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array([path.rpartition("/")[2]]), pa.array([files.get_file_info(path).size]), pa.array([len(index)])], ["name", "size", "records"])

    return materialize(pages.mapInArrow(write, "name string, size long, records long"), "packages")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record.

    A revisit has the headers of the full response, so its size is known without the
    payload. A payload that doesn't match its digest is an error.
    """
    ship_library(packages.sparkSession)
    number = lambda urn: int(n) if (n := urn[len("<urn:page:") : -1]) else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for batch in batches:
            for name, size in zip(batch["name"].to_pylist(), batch["size"].to_pylist()):
                rows = []
                with files.open_input_file(f"{root}/{name}") as file:
                    for headers, body in records(file, size):
                        head, _, payload = body.partition(b"\r\n\r\n")
                        full = int(head.rpartition(b"Content-Length: ")[2])
                        said, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                        if kind == "response" and (digest(payload) != said or len(payload) != full):
                            raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                        refers = headers.get("WARC-Refers-To")
                        rows.append((number(headers["WARC-Record-ID"]), full, said, kind, number(refers) if refers else None))
                types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    spread = packages.repartition(max(1, packages.count()), "name")
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page, written to WARC packages in the shared folder and read back from them."""
    folder = work_dir(spark, "warc")
    pages = mark_revisits(read_table(spark, tables, "pages"))
    return read_packages(write_packages(pages, folder), folder)
