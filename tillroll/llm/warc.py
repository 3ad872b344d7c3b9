"""Web archives as a Spark data source.

``df.write.format("warc")`` writes one record per row; ``spark.read.format("warc")``
plans one partition per archive file, reads each record's headers first and decodes
the payload only if the record passes the pushed filters and payloads are asked for.
Files are reached through Arrow's file systems, so the folder may be on any storage
that they know and all executors share.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    WriterCommitMessage,
)

from tillroll.staging import materialize, scratch_path

SCHEMA = "record_type string, page_id long, url string, refers_to long, payload_digest string, payload_bytes long, payload binary"
ARROW_SCHEMA = pa.schema(
    [
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)
#: A new archive file begins after this many bytes, which bounds a partition of a later read.
FILE_BYTES = 128 << 20
#: Payload bytes of one batch that a reader hands over.
BATCH_BYTES = 8 << 20
#: Names the files of a finished write; files of failed attempts are not in it.
MANIFEST = "_FILES"

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:page:"


def _open_folder(path: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, rest = path.rpartition(":")
    if scheme in ("", "file"):
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return arrow_fs.FileSystem.from_uri(path)


def _header_value(value: str) -> str:
    """A value without characters that would end or break a header line."""
    return re.sub(r"[\x00-\x20\x7f-\U0010ffff]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), value)


def record_bytes(row: dict, date: str) -> bytes:
    """One archive record. Revisits carry the digest and length of the payload they repeat, not the payload."""
    payload = row["payload"] if row["record_type"] == "response" else None
    block = HTTP_HEAD + (payload or b"")
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{RECORD_ID}{row['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else _header_value(row["url"]),
        "WARC-Refers-To": None if row["refers_to"] is None else f"<{RECORD_ID}{row['refers_to']}>",
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Payload-Length": str(row["payload_bytes"]),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _id(value: str | None) -> int | None:
    found = re.fullmatch(rf"<{RECORD_ID}(-?\d+)>", value or "")
    return int(found[1]) if found else None


def read_records(stream: io.BufferedReader, wanted, payloads: bool) -> Iterator[dict]:
    """Records whose headers pass ``wanted``; the blocks of others are skipped unread."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no archive record begins at byte {stream.tell() - len(line)}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        row = {
            "record_type": fields.get("warc-type"),
            "page_id": _id(fields.get("warc-record-id")),
            "url": fields.get("warc-target-uri"),
            "refers_to": _id(fields.get("warc-refers-to")),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            "payload_bytes": int(fields["warc-payload-length"]) if "warc-payload-length" in fields else None,
            "payload": None,
        }
        length = int(fields["content-length"])
        if payloads and row["record_type"] == "response" and wanted(row):
            row["payload"] = stream.read(length).partition(b"\r\n\r\n")[2]
            yield row
        else:
            if wanted(row):
                yield row
            stream.seek(length, io.SEEK_CUR)
        stream.seek(4, io.SEEK_CUR)


@dataclass
class Written(WriterCommitMessage):
    """Names of the archive files that one task has finished."""

    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes archive files under names of their own; the manifest makes them count."""

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, folder = _open_folder(self.path)
        fs.create_dir(folder, recursive=True)
        files: list[str] = []
        out = None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc")
                    out = fs.open_output_stream(f"{folder}/{files[-1]}")
                out.write(record_bytes(row, self.date))
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        fs, folder = _open_folder(self.path)
        fs.create_dir(folder, recursive=True)
        names = [name for m in messages if m for name in m.files]
        with fs.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write("\n".join(sorted(names)).encode())


class WarcReader(DataSourceReader):
    """One partition per archive file; header predicates are applied before any payload is read."""

    TESTS = {
        EqualTo: lambda own, value: own == value,
        In: lambda own, value: own in value,
        GreaterThanOrEqual: lambda own, value: own >= value,
        LessThan: lambda own, value: own < value,
    }

    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if type(f) in self.TESTS and f.attribute != ("payload",):
                self.filters.append(f)
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        for f in self.filters:
            own = row[f.attribute[0]]
            if own is None or not self.TESTS[type(f)](own, f.value):
                return False
        return True

    def partitions(self) -> list[InputPartition]:
        fs, folder = _open_folder(self.path)
        with fs.open_input_stream(f"{folder}/{MANIFEST}") as listed:
            names = listed.read().decode().split()
        return [InputPartition(name) for name in names] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        fs, folder = _open_folder(self.path)
        rows, held = [], 0
        with fs.open_input_file(f"{folder}/{partition.value}") as file:
            for row in read_records(io.BufferedReader(file, 1 << 20), self.wanted, self.payloads):
                rows.append(row)
                held += len(row["payload"] or b"") + 200
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)


class WarcDataSource(DataSource):
    """Options: ``path``, the folder; ``payloads``, false to leave payloads out of a read."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def use_archives(spark: SparkSession) -> None:
    """Register the ``warc`` format and let Spark push filters down to Python sources."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


#: Smallest payload that a later record may refer to instead of repeating it.
REVISIT_BYTES = 100


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """The record of each page: of equal payloads the smallest id is the response, the others revisit it.

    NULL pages have an empty payload, and payloads under ``REVISIT_BYTES`` are never
    revisited. Rows that repeat the smallest id are all responses.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8").alias("payload")
    ).withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    shared = (
        rows.filter(F.col("payload_bytes") >= REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .select(F.col("payload_digest").alias("shared_digest"), "first_id")
    )
    shared = materialize(shared, "shared-payloads")
    repeats = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    return rows.join(shared, F.col("payload_digest") == F.col("shared_digest"), "left").select(
        F.when(repeats, "revisit").otherwise("response").alias("record_type"),
        "page_id",
        "url",
        F.when(repeats, F.col("first_id")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~repeats, F.col("payload")).alias("payload"),
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives and read them back: ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)``.

    Lengths and digests of responses are taken from the payloads read; revisits are
    read by their headers alone.
    """
    spark = pages.sparkSession
    use_archives(spark)
    path = scratch_path(spark, "archive")
    archive_records(pages).write.format("warc").mode("append").option("path", path).save()
    responses = spark.read.format("warc").option("path", path).load().filter(F.col("record_type") == "response")
    revisits = spark.read.format("warc").option("path", path).option("payloads", "false").load()
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return (
        responses.withColumn("payload_digest", F.sha2("payload", 256))
        .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
        .select(columns)
        .unionByName(revisits.filter(F.col("record_type") == "revisit").select(columns))
    )
