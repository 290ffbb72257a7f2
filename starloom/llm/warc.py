"""Web archives (WARC) as a Spark data source, read and written.

    register(spark)
    spark.read.format("warc").load(path).where("record_type = 'response'")

Files hold one gzip member per record, or are not compressed at all.  Reading
takes one or more whole files per task.  A record's headers are parsed first,
and filters on columns that come from them are applied then: the payload of a
record that a filter rejects is passed over without being decoded.
"""

from __future__ import annotations

import gzip
import io
import re
import time
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from starloom.llm.storage import open_folder

# Columns, and the header that each comes from.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
# What a task reads, about; smaller files share a task.
PARTITION_BYTES = 64 << 20
# A writing task starts a new file beyond this size.
FILE_BYTES = 256 << 20
# Payload bytes that are handed to Spark at a time.
BATCH_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7F<>]")


def uri(text: str) -> str:
    """``text`` without characters that would end a header or a record id."""
    return UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", text)


def record(row: dict, date: str) -> bytes:
    """One WARC record: an HTTP response, or for a revisit its headers alone.

    The HTTP headers hold the length of the full payload in either case.
    """
    payload = row["payload"] or b""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    if row["record_type"] != "revisit":
        block += payload
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{uri(row['record_id'])}>", f"WARC-Date: {date}"]
    if row["target_uri"]:
        lines.append(f"WARC-Target-URI: {uri(row['target_uri'])}")
    lines.append(f"WARC-Payload-Digest: sha256:{row['payload_digest']}")
    if row["record_type"] == "revisit":
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{uri(row['refers_to'])}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of record_id, record_type, target_uri, payload, payload_bytes, payload_digest and refers_to.

    A task that is run again writes files of new names.  The job ends by
    listing the files of the tasks that counted, and only those are read.
    """

    def __init__(self, path: str):
        self.path = path
        self.date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        folder, base = open_folder(self.path)
        folder.create_dir(base)
        files, file, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or size >= FILE_BYTES:
                    if file:
                        file.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    file, size = folder.open_output_stream(f"{base}/{files[-1]}", compression=None), 0
                pack = zlib.compressobj(4, wbits=31)
                member = pack.compress(record(row, self.date)) + pack.flush()
                file.write(member)
                size += len(member)
        if file:
            file.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        folder, base = open_folder(self.path)
        folder.create_dir(base)
        with folder.open_output_stream(f"{base}/{uuid.uuid4().hex}.files") as listing:
            listing.write("".join(f"{name}\n" for m in messages if m for name in m.files).encode())

    def abort(self, messages: list[Written | None]) -> None:
        folder, base = open_folder(self.path)
        for name in (name for m in messages if m for name in m.files):
            folder.delete_file(f"{base}/{name}")


def archive_files(path: str) -> list[fs.FileInfo]:
    """The archives below ``path``: those that its listings name, or all if it has none."""
    folder, base = open_folder(path)
    found = folder.get_file_info(fs.FileSelector(base, recursive=True)) if folder.get_file_info(base).type == fs.FileType.Directory else [folder.get_file_info(base)]
    named = set()
    for listing in [f for f in found if f.path.endswith(".files")]:
        with folder.open_input_stream(listing.path) as lines:
            named.update(lines.read().decode().split())
    archives = [f for f in found if f.path.endswith((".warc", ".warc.gz"))]
    return [f for f in archives if f.base_name in named] if any(f.path.endswith(".files") for f in found) else archives


@dataclass
class Archives(InputPartition):
    files: list[str]


def accepts(test: Filter, value: str | None) -> bool:
    if isinstance(test, IsNull):
        return value is None
    if isinstance(test, IsNotNull):
        return value is not None
    if value is None:
        return False
    if isinstance(test, EqualTo):
        return value == test.value
    if isinstance(test, In):
        return value in test.value
    return value.startswith(test.value)


def read_headers(file) -> dict[str, str] | None:
    """Headers up to the empty line, by lower-case name; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    headers = {"": line.decode("utf-8", "replace").strip()}
    name = ""
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in (" ", "\t"):  # goes on from the line before
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def header_columns(headers: dict[str, str]) -> dict[str, str | None]:
    found = {column: headers.get(header) for column, header in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        if found[column]:
            found[column] = found[column].removeprefix("<").removesuffix(">")
    if found["payload_digest"]:
        found["payload_digest"] = found["payload_digest"].rpartition(":")[2]
    return found


def read_records(file, filters: list[Filter]) -> Iterator[dict]:
    """Records of one open archive that pass ``filters``; others are passed over unread."""
    while (headers := read_headers(file)) is not None:
        size = int(headers.get("content-length", 0))
        row = header_columns(headers)
        if not all(accepts(f, row[f.attribute[0]]) for f in filters):
            file.seek(size, io.SEEK_CUR)
            continue
        block = io.BytesIO(file.read(size))
        row["payload_bytes"] = size
        if headers.get("content-type", "").startswith("application/http"):
            row["payload_bytes"] = int((read_headers(block) or {}).get("content-length", size - block.tell()))
        row["payload"] = None if row["record_type"] == "revisit" else block.read()
        yield row


class WarcReader(DataSourceReader):
    """Plans tasks by file size and applies filters on header columns while reading."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            known = isinstance(one, (EqualTo, In, IsNull, IsNotNull, StringStartsWith))
            if known and len(one.attribute) == 1 and one.attribute[0] in HEADERS:
                self.filters.append(one)
            else:
                yield one

    def partitions(self) -> list[Archives]:
        planned, size = [Archives([])], 0
        for file in sorted(archive_files(self.path), key=lambda f: f.path):
            if planned[-1].files and size + file.size > PARTITION_BYTES:
                planned.append(Archives([]))
                size = 0
            planned[-1].files.append(file.path)
            size += file.size
        return planned

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        folder, _ = open_folder(self.path)
        kinds = {"long": pa.int64(), "binary": pa.binary()}
        fields = [c.split() for c in SCHEMA.split(", ")]
        schema = pa.schema([(name, kinds.get(kind, pa.string())) for name, kind in fields])
        rows, size = [], 0
        for path in partition.files:
            with folder.open_input_file(path) as source:
                plain = io.BufferedReader(source, 1 << 20)
                file = gzip.GzipFile(fileobj=plain) if path.endswith(".gz") else plain
                for row in read_records(file, self.filters):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


class WarcDataSource(DataSource):
    """Format ``warc``; its only option is the path."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to ``spark`` and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
