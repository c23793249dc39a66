"""WARC archives as a Spark data source.

`register_warc(spark)` makes the format "warc" known:

    pages.write.format("warc").mode("append").save(path)
    spark.read.format("warc").load(path).where("record_type = 'response'")

A record is one gzip member whose header carries its compressed length, so a reader that doesn't want
a record steps over it without decompressing its payload. Files are the units of work: writers begin a
new one when it is full, readers plan small files together. Filters on the record type and on header
columns are applied after the headers are parsed and before the payload is decoded; a schema without
`payload` decodes none. `digest_matches` says whether a decoded payload has the SHA-1 digest that its
record states; it is null for payloads that weren't decoded and for other kinds of digests, which keep
their prefix, as in `md5:...`.

Files of other writers are read too, compressed record by record or not at all. Paths are opened by
Arrow: `arrow_uri(spark, path)` turns one of Spark's into such a path.

A task writes under a name of its own and only committed files are listed in the archive's manifest,
so lost executors and repeated tasks leave no double records. Folders without a manifest are read
whole. Null payloads are empty, null headers are left out, and an empty table makes an empty archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from barflow.llm.tables import arrow_scheme, arrow_uri, written
from barflow.session import work_path

FILE_BYTES = 64 << 20
PART_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
MANIFEST = "_records.json"
SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, digest_matches boolean"
DECODED = {"payload", "digest_matches"}
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
_PROFILE = b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP = struct.Struct("<4sIBBH2sHII")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record: dict, payload: bytes | None) -> bytes:
    """One record as a gzip member; a record without payload keeps only its headers."""
    block = b"" if payload is None else _HTTP + payload
    lines = [b"WARC/1.1"]
    for column, header in HEADERS.items():
        if record.get(column) is not None:
            value = str(record[column]).replace("\r", "%0D").replace("\n", "%0A")
            lines.append(f"{header}: {'sha1:' if column == 'payload_digest' else ''}{value}".encode("utf-8", "surrogatepass"))
    if record.get("record_type") == "revisit":
        lines.append(_PROFILE)
    lines += [b"WARC-Date: 1970-01-01T00:00:00Z", b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    raw = b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = packer.compress(raw) + packer.flush()
    length = _GZIP.size + len(packed) + 8
    # The extra field "sl" holds the member's compressed and its uncompressed length.
    head = _GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, length, len(raw) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(raw), len(raw) & 0xFFFFFFFF)


def parse_headers(text: bytes) -> dict[str, str]:
    """Header names in lower case and their values."""
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def digest_matches(payload: bytes, digest: str | None) -> bool | None:
    """Whether a payload has the given SHA-1 digest, in base 32 or hexadecimal; null for other digests."""
    if digest is None or ":" in digest:
        return None
    return digest.upper() in (payload_digest(payload), hashlib.sha1(payload).hexdigest().upper())


class _Records:
    """The records of a file, each a gzip member or plain text: headers first, the rest only on demand."""

    def __init__(self, stream):
        self.stream, self.held, self.done = stream, b"", False

    def _fill(self, size: int) -> bool:
        while len(self.held) < size and not self.done:
            more = self.stream.read(max(1 << 16, size - len(self.held)))
            self.done = not more
            self.held += more
        return len(self.held) >= size

    def next(self) -> tuple[dict[str, str], object] | None:
        """Headers of the next record, and a function that returns its block."""
        while self._fill(1) and self.held[:1] in b"\r\n":
            self.held = self.held[1:]
        if not self.held:
            return None
        if self._fill(2) and self.held[:2] != _GZIP_MAGIC:
            return self._plain()
        skip = 0
        if self._fill(_GZIP.size) and self.held[3] == 4 and self.held[12:14] == b"sl":
            skip = _GZIP.unpack_from(self.held)[7]
        unpacker, taken, raw = zlib.decompressobj(31), 0, b""
        while b"\r\n\r\n" not in raw and not unpacker.eof:
            if not self._fill(taken + 1):
                raise ValueError("the archive ends within a record")
            piece = self.held[taken : taken + 1024]
            raw += unpacker.decompress(piece)
            taken += len(piece)
        head, _, begun = raw.partition(b"\r\n\r\n")
        headers = parse_headers(head.lstrip(b"\r\n"))
        state = {"rest": None}

        def block() -> bytes:
            """The record's block; moves past the member when its length wasn't given."""
            nonlocal taken
            if state["rest"] is None:
                parts = [begun]
                while not unpacker.eof:
                    if not self._fill(taken + 1):
                        raise ValueError("the archive ends within a record")
                    piece = self.held[taken : max(skip, taken + (1 << 16))]
                    parts.append(unpacker.decompress(piece))
                    taken += len(piece)
                taken -= len(unpacker.unused_data)
                state["rest"] = b"".join(parts)
            return state["rest"][: int(headers.get("content-length", 0))]

        def leave() -> None:
            if not skip:
                block()
            self._skip(skip or taken)

        self.leave = leave
        return headers, block

    def _plain(self) -> tuple[dict[str, str], object]:
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self._fill(len(self.held) + 1):
                raise ValueError("the archive ends within a record")
        headers = parse_headers(self.held[:end])
        begin, size = end + 4, int(headers.get("content-length", 0))

        def block() -> bytes:
            if not self._fill(begin + size):
                raise ValueError("the archive ends within a record")
            return self.held[begin : begin + size]

        self.leave = lambda: self._skip(begin + size)
        return headers, block

    def _skip(self, size: int) -> None:
        if size <= len(self.held):
            self.held = self.held[size:]
        else:
            self.stream.seek(size - len(self.held), 1)
            self.held = b""


@dataclass
class _Files(InputPartition):
    paths: list[str]


@dataclass
class _Written(WriterCommitMessage):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema):
        self.path, self.names, self.wanted = path, schema.fieldNames(), []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS and column != "payload_bytes":
                self.wanted.append((column, {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self):
        store, root = fs.FileSystem.from_uri(arrow_scheme(self.path))
        found = [x for x in store.get_file_info(fs.FileSelector(root)) if x.is_file]
        manifest = [x.path for x in found if x.base_name.startswith(MANIFEST)]
        if manifest:
            listed = {name for m in manifest for name in json.loads(store.open_input_stream(m).read())}
            found = [x for x in found if x.base_name in listed]
        parts, size = [], PART_BYTES
        for x in sorted((x for x in found if not x.base_name.startswith("_")), key=lambda x: x.path):
            if size + x.size > PART_BYTES:
                parts.append(_Files([]))
                size = 0
            parts[-1].paths.append(x.path)
            size += x.size
        return parts or [_Files([])]

    def read(self, partition) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(arrow_scheme(self.path))
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64(), "digest_matches": pa.bool_()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in self.names])
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as stream:
                records = _Records(stream)
                while (record := records.next()) is not None:
                    row = self._row(*record)
                    records.leave()
                    if row is None:
                        continue
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _row(self, headers: dict[str, str], block) -> dict | None:
        row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        if any(row[column] not in values for column, values in self.wanted):
            return None
        row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
        if DECODED & set(self.names) and row["record_type"] != "revisit":
            body = block()
            row["payload"] = body.partition(b"\r\n\r\n")[2] if body.startswith(b"HTTP/") else body
            row["digest_matches"] = digest_matches(row["payload"], row["payload_digest"])
        return {n: row.get(n) for n in self.names}


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = fs.FileSystem.from_uri(arrow_scheme(self.path))
        store.create_dir(root, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            for row in (row for piece in range(0, batch.num_rows, 256) for row in batch.slice(piece, 256).to_pylist()):
                if out is None:
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                payload = None if row.get("record_type") == "revisit" else row.get("payload") or b""
                size += out.write(encode_record(row, payload))
                if size > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(names)

    def commit(self, messages) -> None:
        store, root = fs.FileSystem.from_uri(arrow_scheme(self.path))
        store.create_dir(root, recursive=True)
        names = [name for m in messages if m for name in m.paths]
        with store.open_output_stream(f"{root}/{MANIFEST}-{uuid.uuid4().hex}", compression=None) as out:
            out.write(json.dumps(names).encode())

    def abort(self, messages) -> None:
        """Files of a failed job stay unlisted, so no reader sees them."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives only grow: write with mode append")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """WARC records of (page_id, url, html) rows; equal payloads are stored once.

    Of pages with equal payloads of at least least_bytes, the one with the largest page_id is the
    response that the others revisit. Only payloads that occur more than once enter the join.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    groups = hashed.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    shared = written(groups.where("n > 1").select("sha1", "latest"), "shared-payloads")
    joined = hashed.join(shared, "sha1", "left")
    revisit = F.col("latest").isNotNull() & (F.col("page_id") != F.col("latest"))
    return joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.format_string("<urn:page:%d>", "page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.format_string("<urn:page:%d>", "latest")).alias("refers_to"),
        base32("sha1").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def base32(hex_column: str):
    """Base 32 of 40 hexadecimal digits: every five digits are four characters."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    groups = [F.conv(F.substring(hex_column, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*[F.substring(letters, F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)])


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each page as the archive holds it.

    Payloads are decoded for responses only. One that came back changed stops the job.
    """
    register_warc(spark)
    path = arrow_uri(spark, work_path(spark, "warc", fresh=True))
    archive_records(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet")).write.format("warc").mode("append").save(path)
    whole = F.when(F.col("digest_matches"), F.length("payload").cast("long")).otherwise(F.raise_error(F.concat(F.lit("changed payload: "), "record_id")).cast("long"))
    full = spark.read.format("warc").load(path).where("record_type = 'response'").withColumn("payload_bytes", whole)
    bare = spark.read.format("warc").schema(SCHEMA.partition(", payload binary")[0]).load(path).where("record_type = 'revisit'")
    page = lambda column: F.regexp_extract(column, r"(-?\d+)>$", 1).cast("long")
    return full.drop(*DECODED).unionByName(bare).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
