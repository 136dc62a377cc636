"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A bundle ends with an index
from record identifiers to a frame and the offset in it, and with the seek table that the
seekable Zstandard format puts last; to other readers both are frames to skip. Pages with
the same payload are stored once: the one with the smallest page_id as a response, the
others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.files import read_files, write_files
from aptirisk.llm.workspace import new_folder

FRAME_BYTES = 512 << 10  # records that a frame holds, before compression
BUNDLE_BYTES = 8 << 20  # compressed frames after which a bundle ends
SEEK_TABLE, RECORD_INDEX = 0x184D2A5E, 0x184D2A50  # kinds of skippable frames
SEEKABLE_MAGIC = struct.pack("<I", 0x8F92EAB1)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def record(page_id: object, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record; ``payload`` is None for a revisit, whose HTTP header still tells the full size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {"WARC-Type": "response" if payload is not None else "revisit", "WARC-Record-ID": f"<{identifier(page_id)}>", "WARC-Date": date,
              "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"), "WARC-Payload-Digest": f"sha1:{digest}"}
    if payload is None:
        fields |= {"WARC-Refers-To": f"<{identifier(refers_to)}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def identifier(page_id: object) -> str:
    return RECORD_ID + ("" if page_id is None else quote(str(page_id), safe=""))


def parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """The record at an offset: its fields (with the HTTP size as ``payload-bytes``), its payload, and where the next one begins."""
    end = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    block = data[end + 4:end + 4 + int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    fields["payload-bytes"] = http.rpartition(b": ")[2].decode()
    return fields, payload, end + 8 + len(block)


class Bundle:
    def __init__(self) -> None:
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames, self.sizes, self.open, self.open_bytes, self.index, self.size = [], [], [], 0, [], 0

    def add(self, page_id: object, data: bytes) -> None:
        self.index.append((identifier(page_id), len(self.frames), self.open_bytes))
        self.open.append(data)
        self.open_bytes += len(data)
        if self.open_bytes >= FRAME_BYTES:
            self._close()

    def _close(self) -> None:
        if self.open:
            self.frames.append(self.compressor.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.open_bytes))
            self.size += len(self.frames[-1])
            self.open, self.open_bytes = [], 0

    def finish(self) -> pa.RecordBatch:
        """The bundle but for its last four bytes, which all bundles share."""
        self._close()
        names, frames, offsets = zip(*self.index)
        index = pa.record_batch([pa.array(names), pa.array(frames, pa.int32()), pa.array(offsets, pa.int64())], ["record_id", "frame", "offset"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(index)
        listed = sink.getvalue().to_pybytes()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IB", len(self.sizes), 0)
        tail = struct.pack("<II", RECORD_INDEX, len(listed)) + listed + struct.pack("<II", SEEK_TABLE, len(table) + 4) + table
        return pa.record_batch([pa.array([b"".join(self.frames) + tail], pa.binary())], ["content"])


def frames(content: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Compressed start and decompressed size of every frame, by the seek table, and where the table begins."""
    if content[-4:] != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    count = struct.unpack_from("<I", content, len(content) - 9)[0]
    table = len(content) - 9 - 8 * count
    sizes = np.frombuffer(content, "<u4", 2 * count, table).reshape(-1, 2).astype(np.int64)
    return np.concatenate([[0], np.cumsum(sizes[:, 0])]), sizes[:, 1], table - 8


def find_record(content: bytes, page_id: object) -> tuple[dict[str, str], bytes] | None:
    """Fields and payload of one page, of which only the frame is decompressed; None if the bundle lacks it."""
    starts, _, table = frames(content)
    index = pa.ipc.open_stream(pa.py_buffer(content)[int(starts[-1]) + 8:table]).read_next_batch()
    row = pa.compute.index(index.column("record_id"), identifier(page_id)).as_py()
    if row < 0:
        return None
    frame = index.column("frame")[row].as_py()
    data = zstandard.ZstdDecompressor().decompress(content[starts[frame]:starts[frame + 1]])
    return parse(data, index.column("offset")[row].as_py())[:2]


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str | None = None) -> None:
    """One record per row of ``pages`` (page_id, url, html) in bundles under ``path``.

    A null html is an empty payload, a null url leaves the target out. Payloads below
    ``min_revisit_bytes`` are always stored in full. Repeated rows with the smallest page_id
    of their payload are all responses; a page without an id refers to one that has it.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload.cast("binary"))).alias("digest"))
    narrow = pages.select("page_id", F.unhex(F.sha1(payload.cast("binary"))).alias("digest"), F.octet_length(payload).alias("size"))
    shared = (narrow.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    joined = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle()
        for batch in bytetext.slices(batches, "payload"):
            for page_id, url, text, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                again = first is not None and first != page_id
                bundle.add(page_id, record(page_id, url, None if again else data, len(data), base64.b32encode(digest).decode(), first, date))
                if bundle.size >= BUNDLE_BYTES:
                    yield bundle.finish()
                    bundle = Bundle()
        if bundle.index:
            yield bundle.finish()

    write_files(joined.mapInArrow(run, "content binary"), path, SEEKABLE_MAGIC)


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Every record under ``path``: page_id, url, payload (null for revisits), payload_bytes, payload_digest, record_type, refers_to.

    A response whose payload does not match its digest fails the job.
    """
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def page(field: str | None) -> str | None:
        return unquote(field[len(RECORD_ID) + 1:-1]) or None if field else None

    def rows(data: bytes) -> Iterator[tuple]:
        at = 0
        while at < len(data):
            fields, payload, at = parse(data, at)
            digest, stored_here = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
            if stored_here and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
            yield (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), payload if stored_here else None, int(fields["payload-bytes"]),
                   digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for value in batch.column("content"):
                content = value.as_py()
                starts, _, _ = frames(content)
                for a, b in zip(starts[:-1], starts[1:]):
                    found = zip(*rows(reader.decompress(content[a:b])))
                    yield pa.record_batch([pa.array(x, kind) for x, kind in zip(found, kinds)], names)

    schema = "page_id string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"
    read = read_files(spark, path).select("content").mapInArrow(run, schema)
    return read.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC bundles, read them back, and return what each record says of its payload."""
    path = new_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path).drop("url", "payload")
