"""A Spark data source for WARC web archives.

Register :class:`WarcSource`, then use ``spark.read.format("warc").load(folder)`` and
``df.write.format("warc").mode("append").save(folder)``. Each file is one partition.
A record's headers are parsed first. Filters on its type and other header columns are
checked at that point, and the payload of a record that is not wanted is skipped unread:
in plain files by its length, in compressed ones by the skip length that the writer
stores with every record. Reading needs ``spark.sql.python.filterPushdown.enabled``.

Paths may name any store that PyArrow knows, such as ``file:``, ``hdfs:`` or ``s3:``.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from cardwise.llm import hashing

#: Columns and the headers behind them.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
#: Read ahead of a record, enough for most headers.
HEAD_BYTES = 4096
BATCH_BYTES = 4 << 20

_MEMBER = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff"


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it."""
    return fs.FileSystem.from_uri(path if ":" in path else "file://" + os.path.abspath(path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def compressed_record(record: bytes) -> bytes:
    """One gzip member with its compressed and plain sizes in an ``sl`` field."""
    packer = zlib.compressobj(1, wbits=-15)
    body = packer.compress(record) + packer.flush()
    size = len(_MEMBER) + 14 + len(body) + 8
    extra = struct.pack("<H2sHII", 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    return _MEMBER + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _header_value(text: str) -> str:
    return text.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(row: dict) -> bytes:
    """A response with its payload, or a revisit that only describes it."""
    payload = row["payload"] or b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = row["record_type"] == "revisit"
    values = {HEADERS[name]: row[name] for name in ("record_type", "record_id", "target_uri", "refers_to")}
    values |= {"WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
               "WARC-Payload-Digest": "sha1:" + payload_digest(payload), "WARC-Profile": SAME_PAYLOAD if revisit else None,
               "Content-Type": "application/http; msgtype=response"}
    block += b"" if revisit else payload
    lines = [f"{name}: {_header_value(value)}" for name, value in values.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    path: str


class _Writer(DataSourceArrowWriter):
    """Tasks write to a pending folder; the files of successful ones then move up."""

    def __init__(self, path: str):
        self.path = path
        self.pending = f"_pending-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = store_of(self.path)
        store.create_dir(f"{root}/{self.pending}")
        name = f"{self.pending}/{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for part in hashing.slices(batch, "payload"):
                    for row in part.to_pylist():
                        out.write(compressed_record(record_bytes(row)))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = store_of(self.path)
        store.create_dir(root)
        for message in filter(None, messages):
            store.move(f"{root}/{message.path}", f"{root}/{message.path.rpartition('/')[2]}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Pending files stay aside; readers ignore them."""


class _Stream:
    """The bytes of one record, from a plain file or from a gzip member."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start, self.end = file, start, None
        file.seek(start)
        head = file.read(HEAD_BYTES)
        self.packed = head[:2] == b"\x1f\x8b"
        self.data = b""
        if self.packed:
            if head[3] & 4 and head[12:14] == b"sl":
                self.end = start + struct.unpack("<I", head[16:20])[0]
            self.unpacker = zlib.decompressobj(wbits=31)
            self.data = self.unpacker.decompress(head)
        else:
            self.data = head

    def more(self, size: int = BATCH_BYTES) -> bytes:
        found = self.file.read(size)
        if self.packed:
            return self.unpacker.decompress(found) if found and not self.unpacker.eof else b""
        return found

    def headers(self) -> dict[str, str] | None:
        """The record's headers by lower-case name; None at the end of the file."""
        while b"\r\n\r\n" not in self.data and (found := self.more()):
            self.data += found
        head, mark, self.data = self.data.partition(b"\r\n\r\n")
        if not mark:
            if head.strip():
                raise ValueError("the file ends inside a record's headers")
            return None
        lines = head.decode("utf-8", "replace").strip().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record begins at byte {self.start}")
        self.block_start = self.start + len(head) + 4
        fields = (line.partition(":") for line in lines[1:])
        return {name.strip().lower(): value.strip() for name, _, value in fields}

    def block(self, size: int) -> bytes:
        parts, got = [self.data], len(self.data)
        while got < size and (found := self.more(BATCH_BYTES if self.packed else size - got)):
            parts.append(found)
            got += len(found)
        if got < size:
            raise ValueError("the file ends inside a record")
        return b"".join(parts)[:size]

    def after(self, size: int) -> int:
        """Where the next record starts; ``size`` is the length of this one's block."""
        if not self.packed:
            return self.block_start + size + 4
        if self.end is None:
            while not self.unpacker.eof and self.file.tell() < self.file.size():
                self.more()
            self.end = self.file.tell() - len(self.unpacker.unused_data)
        return self.end


@dataclass
class _File(InputPartition):
    path: str


class _Reader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if column in HEADERS:
                self.wanted.append((column, frozenset([condition.value] if isinstance(condition, EqualTo) else condition.value)))
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        store, root = store_of(self.path)
        found = store.get_file_info(fs.FileSelector(root, allow_not_found=False))
        return [_File(f.path) for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty archive
            return
        rows, size = [], 0
        with store_of(self.path)[0].open_input_file(partition.path) as file:
            start, end = 0, file.size()
            while start < end:
                stream = _Stream(file, start)
                if (headers := stream.headers()) is None:
                    break
                length = int(headers["content-length"])
                row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if all(row[column] in values for column, values in self.wanted):
                    rows.append(row | self._payload(stream, headers, row, length))
                    size += 500 + len(rows[-1].get("payload") or b"")
                start = stream.after(length)
                if size > BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        yield self._batch(rows)

    def _payload(self, stream: _Stream, headers: dict[str, str], row: dict, length: int) -> dict:
        http = headers.get("content-type", "").startswith("application/http")
        if not self.payload and not http:
            return {"payload_bytes": length}
        if self.payload or b"\r\n\r\n" not in stream.data:
            stream.data = stream.block(length)
        fields, _, payload = stream.data.partition(b"\r\n\r\n") if http else (b"", b"", stream.data)
        sizes = [int(line[15:]) for line in fields.split(b"\r\n") if line[:15].lower() == b"content-length:"]
        revisit = row["record_type"] == "revisit"
        out = {"payload_bytes": sizes[0] if revisit and sizes else length - (len(fields) + 4 if http else 0)}
        if self.payload and not revisit:
            if row["payload_digest"] not in (None, payload_digest(payload)):
                raise ValueError(f"record {row['record_id']} is damaged: its payload has another digest")
            out["payload"] = payload
        return out

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = [*((name, pa.string()) for name in HEADERS), ("payload_bytes", pa.int64())]
        return pa.RecordBatch.from_pylist(rows, pa.schema(kinds + [("payload", pa.binary())] * self.payload))


class WarcSource(DataSource):
    """``record_id, record_type, target_uri, refers_to, payload_digest`` (base32 SHA-1),
    ``payload_bytes, payload``. The option ``payload=false`` leaves the last one out.

    A revisit has no payload of its own; its digest and length are those of the full
    one. Payloads that are read are checked against their digest. To write, give
    ``record_id, record_type`` (response or revisit), ``target_uri, refers_to, payload``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def _with_payload(self) -> bool:
        return self.options.get("payload", "true").lower() != "false"

    def schema(self) -> str:
        columns = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long"
        return columns + ", payload binary" * self._with_payload()

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], self._with_payload())

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode('append')")
        return _Writer(self.options["path"])


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder; see :class:`WarcSource`. Turns on the
    session's filter pushdown for Python data sources, which this one needs."""
    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
