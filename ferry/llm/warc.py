"""WARC archives as a Spark data source, and the archiving of pages without repeating equal payloads.

A scan plans partitions of whole files. In each record the headers are parsed first; where
a pushed filter rejects the record, or no column needs its payload, the payload is skipped.
In compressed archives written here, every record says how long it is, so that it can be
skipped without being inflated.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage
from pyspark.sql.types import StructType

from ferry.llm import membership
from ferry.llm.storage import join_common_first, shared_folder, written

#: Headers that are columns of their own.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", headers map<string,string>, payload_bytes long, payload binary"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES, PARTITION_BYTES = 1 << 30, 128 << 20
_BLOCK = 1 << 16
_BATCH_ROWS, _BATCH_BYTES = 5000, 8 << 20
#: Where a folder has lists of its files, only listed ones count: others are of writes that failed.
_LISTS = "_lists"
_ARROW = {"headers": pa.map_(pa.string(), pa.string()), "payload_bytes": pa.int64(), "payload": pa.binary()}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that driver and executors share, such as ``file:``, ``hdfs:`` or ``s3:``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


# -- records -------------------------------------------------------------------


def record_bytes(row: dict) -> bytes:
    """One record: its WARC headers, and an HTTP response of which revisits leave out the payload."""
    payload, kind = row.get("payload") or b"", row.get("record_type") or "response"
    size = row.get("payload_bytes") if row.get("payload_bytes") is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    named = [(name, row.get(column)) for column, name in HEADERS.items()]
    named += [("WARC-Profile", IDENTICAL if kind == "revisit" else None), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    # Control characters would end a header early.
    lines = [f"{name}: {re.sub(r'[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', str(value))}" for name, value in named if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def compressed(record: bytes) -> bytes:
    """A gzip member whose ``sl`` field holds its compressed and plain length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    total = 10 + 2 + 12 + len(body) + 8
    field = b"sl" + struct.pack("<HII", 8, total & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(field)) + field
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


class _Plain:
    """The bytes of a file, read in blocks; ``held`` are those read and not yet used."""

    def __init__(self, file):
        self.file, self.held = file, b""

    def more(self) -> bool:
        new = self.file.read(_BLOCK)
        self.held += new
        return bool(new)

    def take(self, size: int) -> bytes:
        parts, left = [], size
        while left > len(self.held):
            parts.append(self.held)
            left, self.held = left - len(self.held), b""
            if not self.more():
                raise ValueError("an archive ends within a record")
        parts.append(self.held[:left])
        self.held = self.held[left:]
        return b"".join(parts)

    def skip(self, size: int) -> None:
        if size > len(self.held):
            self.file.seek(self.file.tell() + size - len(self.held))
            self.held = b""
        else:
            self.held = self.held[size:]


class _Gzip(_Plain):
    """The inflated bytes of a file of gzip members."""

    def __init__(self, file):
        super().__init__(file)
        self.raw, self.start, self.next, self.inflater = b"", 0, None, None

    def _begin(self) -> bool:
        """Turn to the member that begins with the raw bytes; its end is known if it says its length."""
        self.start = self.file.tell() - len(self.raw)
        if len(self.raw) < 24:
            self.raw += self.file.read(_BLOCK)
        if not self.raw:
            return False
        self.inflater, self.next = zlib.decompressobj(31), None
        if self.raw[3] & 4 and self.raw[12:16] == b"sl\x08\x00":
            self.next = self.start + struct.unpack("<I", self.raw[16:20])[0]
        return True

    def more(self) -> bool:
        if self.inflater is None and not self._begin():
            return False
        data = self.raw or self.file.read(_BLOCK)
        if not data:
            raise ValueError("an archive ends within a record")
        self.held += self.inflater.decompress(data, _BLOCK)
        self.raw = self.inflater.unconsumed_tail
        if self.inflater.eof:
            self.raw, self.inflater = self.inflater.unused_data, None
        return True

    def skip(self, size: int) -> None:
        if size >= len(self.held) and self.inflater is not None and self.next is not None:
            self.file.seek(self.next)
            self.held, self.raw, self.inflater = b"", b"", None
            return
        while size > len(self.held):
            size, self.held = size - len(self.held), b""
            if not self.more():
                return
        self.held = self.held[size:]


def _headers(lines: bytes) -> dict[str, str]:
    pairs = [line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")]
    return {name.strip(): value.strip() for name, colon, value in pairs if colon}


def read_records(data: _Plain, wanted: Callable[[dict], bool] = lambda row: True, payload: bool = True) -> Iterator[dict]:
    """The records of an archive as rows; payloads are only taken where they are asked for."""
    while True:
        data.held = data.held.lstrip(b"\r\n")
        while b"\r\n\r\n" not in data.held:
            if not data.more():
                if data.held:
                    raise ValueError("an archive ends within a record")
                return
            data.held = data.held.lstrip(b"\r\n")
        head, data.held = data.held.split(b"\r\n\r\n", 1)
        if not head.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its WARC version")
        headers = _headers(head)
        named = {name.lower(): value for name, value in headers.items()}
        row = {column: named.get(name.lower()) for column, name in HEADERS.items()}
        left = int(named["content-length"])
        if not wanted(row):
            data.skip(left + 4)
            continue
        size = None
        if named.get("content-type", "").startswith("application/http"):
            while b"\r\n\r\n" not in data.held[:left] and len(data.held) < left and data.more():
                pass
            http, mark, _ = data.held[:left].partition(b"\r\n\r\n")
            if mark:
                left -= len(data.take(len(http) + 4))
                size = {k.lower(): v for k, v in _headers(http).items()}.get("content-length")
        row["headers"] = headers
        row["payload_bytes"] = int(size) if size and size.isdigit() else None if row["record_type"] == "revisit" else left
        if payload:
            row["payload"] = data.take(left)
            left = 0
        data.skip(left + 4)
        yield row


# -- data source -----------------------------------------------------------------


@dataclass
class _Files(InputPartition):
    paths: list[str]


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


def _test(filter: Filter) -> Callable[[dict], bool] | None:
    """A filter on a header column as a test of a row; None for any other."""
    column = filter.attribute[0] if len(getattr(filter, "attribute", ())) == 1 else None
    if column not in HEADERS:
        return None
    if isinstance(filter, EqualTo):
        return lambda row: row[column] is not None and row[column] == filter.value
    if isinstance(filter, In):
        return lambda row: row[column] is not None and row[column] in filter.value
    if isinstance(filter, StringStartsWith):
        return lambda row: row[column] is not None and row[column].startswith(filter.value)
    return (lambda row: row[column] is not None) if isinstance(filter, IsNotNull) else None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str], partition_bytes: int):
        self.path, self.columns, self.partition_bytes, self.tests = path, columns, partition_bytes, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            test = _test(f)
            if test is None:
                yield f
            else:
                self.tests.append(test)

    def partitions(self) -> list[_Files]:
        """Files in a row, as many as make up a partition."""
        store, path = _open(self.path)
        found = {f.path: f.size for f in store.get_file_info(fs.FileSelector(path)) if re.search(r"\.warc(\.gz)?$", f.path)}
        lists = store.get_file_info(fs.FileSelector(f"{path}/{_LISTS}", allow_not_found=True))
        if lists:
            names = [n for f in lists for n in json.loads(store.open_input_stream(f.path).read())]
            found = {p: found[p] for p in (f"{path}/{n}" for n in names)}
        parts, filled = [_Files([])], 0
        for p, size in sorted(found.items()):
            if parts[-1].paths and filled + size > self.partition_bytes:
                parts.append(_Files([]))
                filled = 0
            parts[-1].paths.append(p)
            filled += size
        return parts

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        store, _ = _open(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                data = _Gzip(file) if path.endswith(".gz") else _Plain(file)
                for row in read_records(data, lambda row: all(test(row) for test in self.tests), "payload" in self.columns):
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if len(rows) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
        yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {c: _ARROW.get(c, pa.string()) for c in self.columns}
        values = {c: [list(r[c].items()) if c == "headers" else r[c] for r in rows] for c in self.columns}
        return pa.record_batch([pa.array(values[c], kind) for c, kind in kinds.items()], list(kinds))


class WarcWriter(DataSourceArrowWriter):
    """Writes rows with the columns of SCHEMA, of which any may be absent, except ``headers``."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        (store, path), names, file = _open(self.path), [], None
        store.create_dir(path)
        for batch in iterator:
            for i in range(batch.num_rows):
                if file is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(f"{path}/{names[-1]}", compression=None)
                file.write(compressed(record_bytes(batch.slice(i, 1).to_pylist()[0])))
                if file.tell() >= self.file_bytes:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return _Written(names)

    def commit(self, messages: list[_Written | None]) -> None:
        store, path = _open(self.path)
        store.create_dir(f"{path}/{_LISTS}")
        with store.open_output_stream(f"{path}/{_LISTS}/{uuid.uuid4().hex}.json") as file:
            file.write(json.dumps([n for m in messages if m for n in m.names]).encode())

    def abort(self, messages: list[_Written | None]) -> None:
        """Files of a failed write stay unlisted, so no scan reads them."""


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``; a schema without ``payload`` leaves payloads unread.

    Options: ``path``, ``partitionBytes`` for scans and ``fileBytes`` for writes, which append.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names, int(self.options.get("partitionBytes", PARTITION_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        unknown = set(schema.names) - {*HEADERS, "payload_bytes", "payload"}
        if overwrite or unknown:
            raise ValueError(f"archives can't hold the columns {sorted(unknown)}" if unknown else "archives are only appended to")
        return WarcWriter(self.options["path"], int(self.options.get("fileBytes", FILE_BYTES)))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with filters pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# -- pages -----------------------------------------------------------------------


def new_archive(spark: SparkSession) -> str:
    """A folder for an archive, beside the session's other shared tables."""
    return f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base 32, as WARC headers write it; a null text is empty."""

    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(hashlib.sha1((t.as_py() or "").encode()).digest()).decode() for t in texts], pa.string())

    return F.arrow_udf(digests, "string")(payload)


def archive_pages(pages: DataFrame, folder: str, html: str = "html", url: str = "url", key: str = "page_id", least_bytes: int = 0) -> DataFrame:
    """Write a record for every page, and return what the archive's headers say of each.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest key is
    a response, and the others are revisits that refer to it and have no payload. Rows
    without a key are always responses; so are all rows that share the largest key. A null
    page has an empty payload. Returns the key, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``; ``folder`` can be read again with all columns.

    Only small rows are shuffled, besides the few payloads that a filter takes for revisits.
    """
    spark, kind = pages.sparkSession, pages.schema[key].dataType
    register(spark)
    text = F.coalesce(F.col(html), F.lit(""))
    whole = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), payload_digest(text).alias("digest"), F.octet_length(text).cast("long").alias("payload_bytes"), text.cast("binary").alias("payload"))
    whole = whole.withColumn("id", F.xxhash64("key", "digest"))
    seen = written(whole.drop("payload"), "payloads")
    groups = seen.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    revisits = join_common_first(seen.where(F.col("payload_bytes") >= least_bytes), written(groups, "groups"), "digest", "pages")
    revisits = written(revisits.where("key < first").drop("pages"), "revisits")
    maybe = membership.may_hold(membership.build(revisits, "id"), F.col("id"))
    kept = whole.where(~maybe).unionByName(whole.where(maybe).join(revisits.select("id", "key", "digest").distinct(), ["id", "key", "digest"], "left_anti"))

    def urn(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.url_encode(F.col(column).cast("string")), F.lit(">"))

    def records(rows: DataFrame, record_type: str, refers_to: Column, payload: Column) -> DataFrame:
        return rows.select(
            F.lit(record_type).alias("record_type"), F.coalesce(urn("key"), F.lit("<urn:page>")).alias("record_id"),
            F.lit(now).alias("date"), "target_uri", refers_to.alias("refers_to"),
            F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), "payload_bytes", payload.alias("payload"),
        )

    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    out = records(kept, "response", F.lit(None).cast("string"), F.col("payload"))
    out = out.unionByName(records(revisits, "revisit", urn("first"), F.lit(None).cast("binary")))
    out.write.format("warc").mode("append").save(folder)

    def page(column: str) -> Column:
        return F.url_decode(F.regexp_extract(column, "^<urn:page:(.*)>$", 1)).cast(kind)

    # Without the column payload, payloads are skipped.
    found = spark.read.format("warc").schema("record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long").load(folder)
    return found.select(
        F.when(F.col("record_id") != "<urn:page>", page("record_id")).alias(key), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
