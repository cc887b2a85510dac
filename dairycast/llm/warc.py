"""Write pages as WARC archives and read archives as a Spark data source.

``write_archives`` stores each distinct payload once: of records with equal
payloads one is the response, the others are revisits that name it.
``WarcSource`` (format ``warc``) plans one partition per archive file, takes
filters on header fields down into the parser, reads a record's headers before
its payload, and passes over the payload of records that a filter drops.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

#: Column of the source -> WARC header that holds it.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "record_date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
#: Payload bytes gathered before a batch of records goes to Spark.
BATCH_BYTES = 8 << 20


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 of the payload's SHA-1, the digest that WARC headers use."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(number: Column) -> Column:
    """A record's URN, from which ``record_number`` gets the number back."""
    digits = F.lower(F.lpad(F.hex(number.cast("long")), 16, "0"))
    return F.concat(F.lit("<urn:uuid:00000000-0000-0000-"), F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 12), F.lit(">"))


def record_number(urn: Column) -> Column:
    digits = F.concat(F.substring(urn, 30, 4), F.substring(urn, 35, 12))
    return F.conv(digits, 16, -10).cast("long")


def write_archives(pages: DataFrame, path: str, number: str, uri: str, payload: str, least_bytes: int = 0) -> None:
    """Write one WARC record per row below ``path``, through Spark's file systems.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest ``number`` is written as response and the others as revisits;
    all else are responses.  Only numbers and digests are shuffled to find
    them, and a payload shared by a third of the rows is aggregated before.
    A null payload is an empty one, a null URI leaves its header out, and an
    empty table gives an archive without records.  ``number`` must be unique.
    """
    rows = pages.select(
        F.col(number).cast("long").alias("number"),
        F.regexp_replace(F.col(uri), r"[\x00-\x20\x7F]", "%20").alias("uri"),
        F.coalesce(F.col(payload), F.lit("")).alias("payload"),
    ).withColumn("digest", payload_digest(F.col("payload"))).withColumn("bytes", F.octet_length("payload"))
    sizable = rows.where(F.col("bytes") >= least_bytes).select("number", "digest")
    kept = sizable.groupBy("digest").agg(F.max("number").alias("kept"), F.count("*").alias("n")).where("n > 1")
    revisits = sizable.join(kept, "digest").where("number <> kept").select("number", "kept")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("kept").isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("number"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("uri")),
        F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("kept"))),
        F.when(F.col("kept").isNotNull(), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    ]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    records = (
        rows.join(revisits, "number", "left")
        .withColumn("block", F.concat(http, F.when(F.col("kept").isNull(), F.col("payload")).otherwise("")))
        .select(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), F.col("block")).alias("value"))
    )
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)


def _file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path or URI; Hadoop writes local URIs with a single slash."""
    local = re.sub(r"^file:/+", "/", path)
    return (arrow_fs.LocalFileSystem(), local) if local.startswith("/") else arrow_fs.FileSystem.from_uri(path)


def _headers(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header lines up to the next empty line, by lower-case name, and the bytes they take."""
    found, read = {}, 0
    while line := stream.readline():
        read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, read


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and IN filters on header columns; Spark applies the rest."""
        for f in filters:
            name = f.attribute[0]
            if name in HEADERS and isinstance(f, (EqualTo, In)):
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (isinstance(f, IsNotNull) and name in ("record_id", "record_type")):
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files, root = _file_system(self.path)
        found = files.get_file_info(arrow_fs.FileSelector(root, recursive=True))
        archives = [x for x in found if x.is_file and not x.base_name.startswith(("_", "."))]
        return [ArchiveFile(x.path) for x in sorted(archives, key=lambda x: -x.size)] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.value:
            return
        files, _ = _file_system(self.path)
        rows, held = [], 0
        with io.BufferedReader(files.open_input_stream(partition.value), 1 << 20) as stream:
            for row in self._records(stream):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)

    def _records(self, stream: io.BufferedReader) -> Iterator[dict]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers, _ = _headers(stream)
            left = int(headers.get("content-length", 0))
            row = {column: headers.get(header) for column, header in HEADERS.items()}
            if all(row[column] in values for column, values in self.wanted.items()):
                size = left
                if headers.get("content-type", "").startswith("application/http"):
                    http, read = _headers(stream)
                    size = int(http.get("content-length", 0))
                    left -= read
                row["payload_bytes"] = size
                row["payload"] = None
                if self.payloads:
                    row["payload"], left = stream.read(left), 0
                yield row
            while left > 0:
                left -= len(stream.read(min(left, 1 << 20))) or left


ARROW_SCHEMA = pa.schema([*((name, pa.string()) for name in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``; option ``payloads=false`` leaves payloads unread.

    ``payload`` is the record's content without its HTTP headers, null where
    unread; ``payload_bytes`` is its full length, for revisits too.  Fields a
    record lacks are null.  Archives may be plain or gzipped.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Archives below ``path`` as a table, with header filters taken into the parser."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
