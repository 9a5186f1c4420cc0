"""WARC archives as a Spark data source, and archives of web pages without repeated payloads.

The reader plans one partition per file.  It reads a record's headers first,
tests the pushed-down conditions on them, and passes over the payloads of
records that are not wanted.  Files may be plain or compressed per record; a
compressed record written here states its length in its gzip header, so that
its payload is passed over without being read or decompressed.
"""

from __future__ import annotations

import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from moodscope.session import fresh_folder

SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, payload_digest string, "
    "refers_to string, payload_length long, payload binary"
)
# The header that each text column is stored in.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
# A writing task begins a new file once the last one holds so many bytes.
FILE_BYTES = 1 << 30
# Payloads of this size or more are stored once.
REVISIT_BYTES = 1000
# A compressed record begins with the magic number, deflate and the flag for an extra field ...
_GZIP = b"\x1f\x8b\x08\x04"
# ... which follows at byte 10: its size, the name and size of its one entry, the record's compressed length and its plain one.
_LENGTHS = struct.Struct("<H2sHII")
# Bytes read from a file at once: enough for the headers of a record, little beside a skipped payload.
PIECE_BYTES = 1 << 14


def _location(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _record(row: dict) -> bytes:
    """One record with its HTTP headers; a revisit has no payload of its own."""
    kind, payload = row["record_type"] or "response", row["payload"] or b""
    length = len(payload) if row["payload_length"] is None else row["payload_length"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    # White space and control characters would break the header lines.
    lines = [f"{name}: {quote(row[column], safe='!#$%&()*+,/:;=?@[]~<>')}" for column, name in HEADERS.items() if row[column] is not None]
    if kind == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _compressed(record: bytes) -> bytes:
    """A gzip member that states its own length."""
    packer = zlib.compressobj(6, wbits=-zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    length = 10 + _LENGTHS.size + len(body) + 8
    head = _GZIP + bytes(5) + b"\xff" + _LENGTHS.pack(12, b"sl", 8, length, len(record))
    return head + body + struct.pack("<II", zlib.crc32(record), len(record))


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes hidden files, which the commit of the whole job makes visible."""

    def __init__(self, path: str, compressed: bool) -> None:
        self.path, self.compressed = path, compressed

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _location(self.path)
        store.create_dir(folder, recursive=True)
        names, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() >= FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc" + ".gz" * self.compressed)
                    out = store.open_output_stream(f"{folder}/.{names[-1]}", compression=None)
                record = _record(row)
                out.write(_compressed(record) if self.compressed else record)
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _location(self.path)
        for name in (name for message in messages if message for name in message.files):
            store.move(f"{folder}/.{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = _location(self.path)
        for name in (name for message in messages if message for name in message.files):
            store.delete_file(f"{folder}/.{name}")


class _Member(io.RawIOBase):
    """One compressed record, read and decompressed only as far as it is asked for."""

    def __init__(self, file: io.BufferedIOBase, length: int) -> None:
        self.file, self.left, self.unpacker = file, length, zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        data = self.unpacker.decompress(self.unpacker.unconsumed_tail, len(target))
        while not data and not self.unpacker.eof:
            packed = self.file.read(min(self.left, PIECE_BYTES))
            if not packed:
                raise EOFError("an archive ends inside a record")
            self.left -= len(packed)
            data = self.unpacker.decompress(packed, len(target))
        target[: len(data)] = data
        return len(data)


def _streams(file: io.BufferedIOBase, compressed: bool) -> Iterator[io.BufferedIOBase]:
    """Streams of records: one for each compressed record of stated length, then one for all the rest."""
    start = 0
    while compressed:
        head = file.read(10 + _LENGTHS.size)
        file.seek(start)
        if head[:4] != _GZIP or len(head) < 10 + _LENGTHS.size:
            break
        size, name, _, length, _ = _LENGTHS.unpack(head[10:])
        if (size, name) != (12, b"sl"):
            break
        yield io.BufferedReader(_Member(file, length))
        start += length
        file.seek(start)
    yield gzip.open(file) if compressed else file


def _headers(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header lines up to the next empty one, by lower-case name, and the bytes that they take."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


class WarcReader(DataSourceReader):
    """Reads the records whose headers meet all conditions."""

    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, frozenset[str]]] = []
        self.beginnings: list[tuple[str, str]] = []

    def partitions(self) -> Sequence[InputPartition]:
        store, folder = _location(self.path)
        files = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        names = sorted(f.path for f in files if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] != ".")
        return [InputPartition(name) for name in names or [None]]

    def _meets(self, row: dict[str, str | None]) -> bool:
        return all(row[c] in values for c, values in self.wanted) and all((row[c] or "").startswith(v) for c, v in self.beginnings)

    def _record(self, stream: io.BufferedIOBase) -> tuple[tuple | None, int]:
        """The record that begins after its version line, none if it isn't wanted, and how many of its bytes are still unread."""
        headers, _ = _headers(stream)
        left = int(headers.get("content-length", 0))
        row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        if not self._meets(row):
            return None, left
        length = None
        if headers.get("content-type", "").startswith("application/http"):
            http, size = _headers(stream)
            length, left = http.get("content-length"), left - size
        length = int(length) if length else left
        payload = None
        if self.payload and row["record_type"] != "revisit":
            payload, left = stream.read(left), 0
        columns = ("record_id", "record_type", "date", "target_uri", "payload_digest", "refers_to")
        return (*(row[c] for c in columns), length, payload), left

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        store, _ = _location(self.path)
        with store.open_input_file(partition.value) as file:
            for stream in _streams(io.BufferedReader(file, PIECE_BYTES), partition.value.endswith(".gz")):
                while version := stream.readline():
                    if not version.startswith(b"WARC/"):
                        continue  # the empty lines after a record
                    row, left = self._record(stream)
                    if row:
                        yield row
                    if not stream.seekable():
                        break  # the stream holds this record only
                    stream.seek(left, io.SEEK_CUR)


class PushdownReader(WarcReader):
    """Takes over conditions on the text columns, which are tested before a payload is touched."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, (EqualTo, In, StringStartsWith)) else None
            if column not in HEADERS:
                yield condition
            elif isinstance(condition, StringStartsWith):
                self.beginnings.append((column, condition.value))
            else:
                self.wanted.append((column, frozenset(condition.value if isinstance(condition, In) else [condition.value])))


class WarcSource(DataSource):
    """Format ``warc``.  Options: ``path``, ``payload`` (false leaves payloads unread), ``compressed``, ``pushdown``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def _on(self, option: str, default: str) -> bool:
        return self.options.get(option, default).lower() == "true"

    def reader(self, schema: StructType) -> WarcReader:
        return (PushdownReader if self._on("pushdown", "false") else WarcReader)(self.options["path"], self._on("payload", "true"))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"], self._on("compressed", "false"))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives in a folder; conditions are pushed down where the session allows it."""
    spark.dataSource.register(WarcSource)
    pushdown = spark.conf.get(PUSHDOWN, "false")
    return spark.read.format("warc").option("payload", str(payload)).option("pushdown", pushdown).load(path)


def write_warc(records: DataFrame, path: str, compressed: bool = False) -> None:
    """Append records with the columns of ``SCHEMA`` to the archives in a folder."""
    records.sparkSession.dataSource.register(WarcSource)
    columns = StructType.fromDDL(SCHEMA).names
    records.select(*columns).write.format("warc").option("compressed", str(compressed)).mode("append").save(path)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Records of web pages; of equal payloads of 1000 bytes or more only that of the largest id is stored.

    The others become revisits that refer to it.  A null page is an empty
    payload; a row with a null id is always stored whole.
    """
    payload = F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.length("payload") >= REVISIT_BYTES).select("id", "digest")
    stored = large.groupBy("digest").agg(F.max("id").alias("stored"), F.min("id").alias("low")).where("low < stored")
    revisits = large.distinct().join(stored, "digest").where("id < stored").select("id", "digest", "stored")
    urn = lambda column: F.format_string("<urn:page:%s>", F.coalesce(F.col(column).cast("string"), F.lit("")))
    revisit = F.col("stored").isNotNull()
    return rows.join(revisits, ["id", "digest"], "left").select(
        urn("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(revisit, urn("stored")).alias("refers_to"),
        F.length("payload").cast("long").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page to archives in the shared folder and describe the records as read back.

    Returns one row per page: the id column, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-1, recomputed from the stored payload),
    ``record_type`` and ``refers_to`` (for revisits, the id of the page that holds the payload).

    Responses and revisits are read apart, by conditions on the record type
    that the reader tests on the headers; revisits are read without touching a
    payload.  For that, the session's pushdown to Python data sources is turned on.
    """
    spark = pages.sparkSession
    path = fresh_folder(spark, "warc")
    write_warc(page_records(pages, id_col, url_col, html_col), path, compressed=True)
    spark.conf.set(PUSHDOWN, "true")
    responses = read_warc(spark, path).where("record_type = 'response'").withColumn("digest", F.sha1("payload"))
    revisits = read_warc(spark, path, payload=False).where("record_type = 'revisit'")
    revisits = revisits.withColumn("digest", F.substring_index("payload_digest", ":", -1))
    number = lambda column: F.regexp_extract(column, "urn:page:(-?[0-9]+)", 1).try_cast("long")
    return responses.union(revisits).select(
        number("record_id").alias(id_col),
        F.col("payload_length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
