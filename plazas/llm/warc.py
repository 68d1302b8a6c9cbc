"""WARC archives as a Spark data source named ``warc``.

Reading plans partitions of whole files, small ones together. A reader parses a
record's headers first and tests them against the filters that Spark pushes
down on type, id, URI, digest and reference; the payload of a record that fails,
or of any record if the option ``payload`` is ``false``, is stepped over and
never decoded. Plain ``.warc`` files are sought past it.

Writing gives each task its own files, closed at ``file_bytes``. A commit adds a
list of the files that count, so files of failed or repeated tasks are never
read. Archives from elsewhere need no such list.

Payloads that occur more than once are stored once: :func:`with_revisits` marks
the others as revisits of the record that holds the payload.

Defined results for odd rows: null payloads are empty; a null id or URI leaves
its header out and reads back as null; an empty table writes an empty archive,
which reads back without rows. Every row is a record: repeated rows whose id holds
a payload are responses each.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_type string, record_id string, target_uri string, payload_digest string, "
    "refers_to string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 256 << 20
PARTITION_BYTES = 128 << 20
LIST_PREFIX = "_files-"


def urn(record_id: object) -> str:
    """The URI that a record id is written as."""
    return f"<urn:record:{record_id}>"


def plain(header: str | None, name: str) -> str | None:
    """A header's value as column ``name`` gives it: ids without their URI, digests without their algorithm."""
    if header is None:
        return None
    if name in ("record_id", "refers_to"):
        return header.strip("<>").removeprefix("urn:record:")
    return header.removeprefix("sha1:") if name == "payload_digest" else header


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _head(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """Header fields up to the blank line, names in lower case; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    fields, name = {}, ""
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[:1] in " \t" and name:
            fields[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        fields[name] = value.strip()
    return fields


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS:
                self.wanted.append((column, frozenset([f.value] if isinstance(f, EqualTo) else f.value)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        system, root = open_folder(self.path)
        info = system.get_file_info(root)
        found = [info] if info.is_file else system.get_file_info(fs.FileSelector(root, recursive=True))
        lists = [f for f in found if f.base_name.startswith(LIST_PREFIX)]
        counted: set[str] = set()
        for f in lists:
            with system.open_input_stream(f.path) as stream:
                counted.update(stream.read().decode().split())
        files = [f for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and (not lists or f.base_name in counted)]
        parts, size = [], PARTITION_BYTES
        for f in sorted(files, key=lambda f: f.path):
            if size + f.size > PARTITION_BYTES:
                parts.append(Files([]))
                size = 0
            parts[-1].paths.append(f.path)
            size += f.size
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = open_folder(self.path)
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 16)
                yield from self.records(stream)

    def records(self, stream: io.BufferedIOBase) -> Iterator[tuple]:
        while (head := _head(stream)) is not None:
            end = stream.tell() + int(head.get("content-length", 0))
            values = {name: plain(head.get(header.lower()), name) for name, header in HEADERS.items()}
            if all(values[name] in options for name, options in self.wanted):
                size = None
                if "application/http" in head.get("content-type", ""):
                    size = int((_head(stream) or {}).get("content-length", end - stream.tell()))
                whole = self.with_payload and values["record_type"] != "revisit"
                payload = stream.read(end - stream.tell()) if whole else None
                yield (*values.values(), size if size is not None else end - stream.tell() if payload is None else len(payload), payload)
            stream.seek(end)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    """Writes rows with the columns of ``SCHEMA``; digests are given as SHA-1 in hexadecimal."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.suffix = ".warc" if options.get("compression", "gzip") == "none" else ".warc.gz"
        self.file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self.date = options.get("date", "1970-01-01T00:00:00Z")

    def record(self, row) -> bytes:
        payload = bytes(row.payload or b"")
        digest = base64.b32encode(bytes.fromhex(row.payload_digest)).decode()
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        block = http if row.record_type == "revisit" else http + payload
        fields = {
            "WARC-Type": row.record_type,
            "WARC-Record-ID": None if row.record_id is None else urn(row.record_id),
            "WARC-Date": self.date,
            "WARC-Target-URI": None if row.target_uri is None else " ".join(row.target_uri.split()),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": None if row.refers_to is None else urn(row.refers_to),
            "WARC-Profile": IDENTICAL if row.record_type == "revisit" else None,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
        whole = b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"
        return whole if self.suffix == ".warc" else gzip.compress(whole, 1)

    def write(self, iterator: Iterator) -> Written:
        system, root = open_folder(self.path)
        system.create_dir(root, recursive=True)
        names, out, size = [], None, 0
        for row in iterator:
            if out is None or size >= self.file_bytes:
                if out is not None:
                    out.close()
                names.append(f"{uuid.uuid4().hex}{self.suffix}")
                out, size = system.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
            record = self.record(row)
            out.write(record)
            size += len(record)
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = open_folder(self.path)
        system.create_dir(root, recursive=True)
        names = [n for m in messages if m is not None for n in m.names]
        with system.open_output_stream(f"{root}/{LIST_PREFIX}{uuid.uuid4().hex}", compression=None) as out:
            out.write("\n".join(names).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to; save to a new folder to replace one")
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make ``warc`` known to the session and let Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", text_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Records to write, one per page. Of equal payloads the largest id is the response and the others revisit it.

    Payloads under ``least_bytes`` are always stored. Payloads are compared by
    digest, and only digests and ids are gathered to find the repeated ones.
    """
    payload = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload"))
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisit = F.col("holder").isNotNull() & (F.col("id").isNull() | (F.col("id") != F.col("holder")))
    return rows.join(repeated, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("id").cast("string").alias("record_id"),
        "target_uri",
        "payload_digest",
        F.when(revisit, F.col("holder").cast("string")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
