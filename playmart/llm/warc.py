"""WARC archives as a Spark data source."""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)

from playmart.llm.scratch import stored

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")
#: The WARC header of each column that a filter can be pushed to.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SKIP = 1 << 20


def _value(header: str, text: str) -> str:
    return text.removeprefix("sha1:") if header == "warc-payload-digest" else text.strip("<>") if header in (
        "warc-record-id", "warc-refers-to") else text


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    moves: list[tuple[str, str]]


def _headers(stream) -> dict[str, str] | None:
    """The header lines up to the next blank line; None at the end of the file."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    found = {"": first.decode("utf-8", "replace").strip()}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, text = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = text.strip()
    return found


def read_records(stream, wanted: dict[str, set[str]], payload: bool) -> Iterator[tuple]:
    """Rows of SCHEMA from an open archive.  Headers are parsed first; the blocks of
    records that ``wanted`` rules out are passed over without being decoded."""
    while (head := _headers(stream)) is not None:
        if not head[""].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {head['']!r}")
        left = int(head["content-length"])
        row = {column: _value(h, head[h]) if h in head else None for column, h in HEADERS.items()}
        if all(row[column] in values for column, values in wanted.items()):
            size = body = None
            if head.get("content-type", "").startswith("application/http"):
                start = stream.tell()
                size = int((_headers(stream) or {}).get("content-length", 0))
                left -= stream.tell() - start
            if payload and row["record_type"] != "revisit":
                body, left = stream.read(left), 0
            yield (*row.values(), size if size is not None else int(head["content-length"]), body)
        while left > 0:
            got = len(stream.read(min(left, SKIP)))
            if not got:
                raise ValueError("the archive ends inside a record")
            left -= got


class WarcReader(DataSourceReader):
    """Plans one partition for about ``partitionBytes`` of files."""

    def __init__(self, options: dict):
        self.path, self.payload = options["path"], options.get("payload", "true") == "true"
        self.size, self.wanted = int(options.get("partitionBytes", 64 << 20)), {}

    def pushFilters(self, filters: list[Filter]):
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is not None and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                known = self.wanted.get(f.attribute[0], values)
                self.wanted[f.attribute[0]] = known & values
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, path = fs.FileSystem.from_uri(self.path)
        files = [x for x in store.get_file_info(fs.FileSelector(path, recursive=True))
                 if x.path.endswith((".warc", ".warc.gz")) and "/_" not in x.path[len(path):]]
        groups, room = [], 0
        for x in sorted(files, key=lambda x: x.path):
            if not groups or x.size > room:
                groups, room = [*groups, []], self.size
            groups[-1].append(x.path)
            room -= x.size
        return [Files(paths) for paths in groups] or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                yield from read_records(stream, self.wanted, self.payload)


def record_bytes(row) -> bytes:
    """One WARC record of an HTTP response, or of a revisit without its payload."""
    payload = b"" if row["record_type"] == "revisit" else bytes(row["payload"] or b"")
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}"
             "\r\n\r\n").encode() + payload
    clean = lambda text: " ".join((text or "").split())
    head = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"),
            ("WARC-Target-URI", clean(row["target_uri"])), ("WARC-Date", row["date"]),
            ("WARC-Payload-Digest", f"sha1:{row['payload_digest']}")]
    if row["record_type"] == "revisit":
        head += [("WARC-Refers-To", f"<{row['refers_to']}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


class WarcWriter(DataSourceWriter):
    """Writes one archive per task, each record a gzip member of its own.

    Tasks write under a hidden name; the commit moves the files of successful
    attempts into place, so a lost executor leaves no half archive behind.
    """

    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, rows) -> Written:
        store, path = fs.FileSystem.from_uri(self.path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        store.create_dir(f"{path}/_writing", recursive=True)
        with store.open_output_stream(f"{path}/_writing/{name}", compression=None) as out:
            for row in rows:
                out.write(gzip.compress(record_bytes(row), 3, mtime=0))
        return Written([(f"{path}/_writing/{name}", f"{path}/{name}")])

    def commit(self, messages) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for source, target in message.moves if message else []:
                store.move(source, target)

    def abort(self, messages) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for source, _ in message.moves if message else []:
                store.delete_file(source)


class WarcSource(DataSource):
    """Format "warc": rows of SCHEMA from and to .warc and .warc.gz files.

    Paths may be in any store that pyarrow opens by its URI.  Options:
    ``payload`` = false leaves payloads undecoded (null); ``partitionBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def _uri(path: str) -> str:
    return path if "://" in path else "file://" + path.removeprefix("file:")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``.  Equality and IN filters on
    header columns reach the parser and spare the payloads of other records."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(_uri(path))


def _base32(digest: Column) -> Column:
    @F.udf("string")
    def encode(digest):
        return base64.b32encode(digest).decode()
    return encode(digest)


def write_warc(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Archives ``pages`` (page_id, url, html) under ``path``, captured at ``date``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest page_id is stored; the others become revisit records that refer
    to it.  Record ids are urn:page: and the page_id.  Null html is an empty
    payload, a null url an empty target.  Pages without a page_id are always
    stored in full, under random ids.  Rows that repeat the smallest page_id are
    each stored.  An empty table writes no records.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.unhex(F.sha1("payload")))
    firsts = stored(keyed.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull())
                    .groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                    .where("last > first").select("digest", "first"), "warc-firsts")
    is_copy = F.col("first") < F.col("page_id")
    urn = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    records = keyed.join(firsts, "digest", "left").select(
        F.coalesce(urn(F.col("page_id")), F.concat(F.lit("urn:uuid:"), F.uuid())).alias("record_id"),
        F.when(is_copy, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.lit(date).alias("date"), _base32(F.col("digest")).alias("payload_digest"),
        F.when(is_copy, urn(F.col("first"))).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(is_copy, F.lit(None)).otherwise(F.col("payload")).alias("payload"))
    spark.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(_uri(path))
