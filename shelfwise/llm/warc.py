"""Read and write WARC archives as a Spark data source.

Archives are gzip files with one member for each record. A read plans one
partition per file and evaluates predicates on header fields while it parses
headers; payloads of other records, and all payloads when the column isn't
asked for, are skipped without being decoded. Paths go through pyarrow's file
systems, so archives can lie in any store that it reaches.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
LEAST_REVISIT_BYTES = 100
BATCH_BYTES = 8 << 20
# The header that holds each column.
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_UNDATED = "1970-01-01T00:00:00Z"


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives can only be appended to")
        return WarcWriter(self.options["path"])


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns, self.tests = folder, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over the predicates on header columns; Spark evaluates the others."""
        for one in filters:
            column = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            if column in _HEADERS and isinstance(one, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.tests.append((column, one))
            else:
                yield one

    def partitions(self) -> list[ArchiveFile]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path) if f.base_name.endswith(".warc.gz") and f.base_name[0] not in "_."]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        schema = pa.schema([(c, pa.binary() if c == "payload" else pa.int64() if c == "payload_length" else pa.string()) for c in self.columns])
        rows, size = [], 0
        with store.open_input_stream(partition.path, compression=None) as raw, gzip.open(io.BufferedReader(raw, 1 << 20)) as file:
            for row in records(file, lambda row: all(_holds(test, row[c]) for c, test in self.tests), "payload" in self.columns):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _holds(test: Filter, value: str | None) -> bool:
    if isinstance(test, IsNotNull) or value is None:
        return value is not None
    if isinstance(test, In):
        return value in test.value
    return value.startswith(test.value) if isinstance(test, StringStartsWith) else value == test.value


def records(file: io.BufferedIOBase, wanted: Callable[[dict], bool], payloads: bool) -> Iterator[dict]:
    """The records of an uncompressed stream whose header columns are ``wanted``."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = _header_lines(file)
        length = int(headers.get("content-length", 0))
        row = {column: headers.get(name.lower()) for column, name in _HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        if not wanted(row):
            _skip(file, length)
            continue
        row |= {"payload_length": length, "payload": None}
        if headers.get("content-type", "").startswith("application/http"):
            start = file.tell()
            file.readline()
            answer = _header_lines(file)
            length -= file.tell() - start
            row["payload_length"] = int(answer.get("content-length", length))
        if payloads and row["record_type"] != "revisit":
            row["payload"] = file.read(length)
        else:
            _skip(file, length)
        yield row


def _header_lines(file: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := file.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _skip(file: io.BufferedIOBase, length: int) -> None:
    while length > 0 and (part := file.read(min(length, 1 << 20))):
        length -= len(part)


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one hidden file; the commit gives those of successful tasks their final names."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder, recursive=True)
        path, some = f"{folder}/_part-{uuid.uuid4().hex}.warc.gz", False
        try:
            with store.open_output_stream(path, compression=None) as out:
                for batch in iterator:
                    for row in batch.to_pylist():
                        out.write(gzip.compress(record(row), 1, mtime=0))
                        some = True
        except BaseException:
            store.delete_file(path)
            raise
        if not some:
            store.delete_file(path)
        return WrittenFile(path if some else None)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.folder)
        for m in messages:
            if m and m.path:
                store.move(m.path, m.path.replace("/_part-", "/part-"))

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.folder)
        for m in messages:
            if m and m.path:
                store.delete_file(m.path)


def record(row: dict) -> bytes:
    """One WARC record with the HTTP answer that carried the payload; a revisit has only the answer's header."""
    answer = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['payload_length']}\r\n\r\n").encode()
    block = answer + (b"" if row["record_type"] == "revisit" else row["payload"] or b"")
    values = row | {"record_id": f"<{row['record_id']}>", "refers_to": row["refers_to"] and f"<{row['refers_to']}>"}
    fields = [(name, values[column]) for column, name in _HEADERS.items() if values[column] is not None]
    if row["record_type"] == "revisit":
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    fields += [("WARC-Date", _UNDATED), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _one_line(value: object) -> str:
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in str(value))


def page_records(pages: DataFrame) -> DataFrame:
    """A record for each row of ``pages`` (page_id, url, html), with equal payloads kept once.

    The payload is the html in UTF-8, empty for null. Among payloads of at
    least ``LEAST_REVISIT_BYTES`` that are equal, the one with the smallest
    page_id is a response and the others revisit it; all other records are
    responses. Rows that share the smallest page_id are all responses, and so
    are rows without page_id if no other row has their payload. Control
    characters of a url are written percent-encoded.
    """
    rows = pages.select("page_id", F.col("url").alias("target_uri"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("payload_length", F.octet_length("payload").cast("long"))
    digests = pages.select("page_id", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    firsts = (digests.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy(F.sha2("payload", 256).alias("digest"))
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n"))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return rows.join(firsts, "digest", "left").select(
        _urn(F.col("page_id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(again, _urn(F.col("first"))).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_length", F.when(~again, F.col("payload")).alias("payload"))


def _urn(page_id):
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")))


def write_archives(records: DataFrame, folder: str) -> None:
    """Append the records (columns of ``SCHEMA``) to the archives of ``folder``."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)


def read_archives(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """The records of all archives in ``folder``; leave ``payload`` out of ``schema`` to skip all payloads."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(schema).load(folder)
