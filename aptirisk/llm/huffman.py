"""Token ids of a corpus in compact binary files: canonical Huffman codes of limited length.

The code is built from the counts of all ids. A file holds consecutive documents in
ascending doc_id order as blocks that start on a byte and decode on their own; within a
block the bit length of every ``SEGMENT`` ids is kept, so a reader can start there too, and
decodes all segments side by side with one table look-up per id. The directory at the end
(an Arrow record batch) has the documents, the blocks, the checkpoints and the code.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.files import read_files, write_files
from aptirisk.llm.tokens import encoder, end_task, read_vocabulary
from aptirisk.llm.workspace import new_folder, stored

LONGEST = 18  # bits in the longest code
SEGMENT = 256  # ids between checkpoints
BLOCK = 256 * SEGMENT  # ids in a block
FILE_BYTES = 8 << 20  # encoded bytes after which a file ends, at the next document
MAGIC = b"HUFIDS01"
ID_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length per id that minimises the total bits with none above ``longest`` (package-merge); 0 for absent ids."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"codes of at most {longest} bits can't tell {len(used)} ids apart")
    out = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        out[used] = 1
        return out
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    merged, leaves = weights, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        leaves.append(order < len(weights))
    taken = 2 * len(used) - 2
    for is_leaf in reversed(leaves):
        single = int(np.count_nonzero(is_leaf[:taken]))
        out[used[:single]] += 1
        taken = 2 * (taken - single)
    return out


def codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each id: shorter first, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    size = lengths[order].astype(np.uint64)
    steps = np.uint64(1) << (np.uint64(LONGEST) - size)
    out = np.zeros(len(lengths), np.uint64)
    out[order] = (np.cumsum(steps) - steps) >> (np.uint64(LONGEST) - size)
    return out


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For every next ``LONGEST`` bits: the id, shifted left by 5, and its code length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    entry = (order.astype(np.uint32) << np.uint32(5)) | lengths[order]
    table = np.repeat(entry, np.int64(1) << (LONGEST - lengths[order].astype(np.int64)))
    return np.concatenate([table, np.zeros((1 << LONGEST) - len(table), np.uint32)])


def encode_block(ids: np.ndarray, code: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of up to ``BLOCK`` ids, padded to whole bytes, and the bits in each segment."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    at = ends - size
    word, left = at >> 5, (64 - (at & 31) - size).astype(np.uint64)
    value = code[ids] << left
    total = int(ends[-1])
    n = (total + 31) // 32 + 1
    # Codes that share a 32-bit word have no bit in common, so sums put them together exactly.
    words = np.bincount(word, (value >> np.uint64(32)).astype(float), n) + np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(float), n + 1)[:n]
    segment_ends = ends[np.minimum(np.arange(SEGMENT - 1, len(ids) + SEGMENT - 1, SEGMENT), len(ids) - 1)]
    return words.astype(">u4").tobytes()[:(total + 7) // 8], np.diff(segment_ends, prepend=0).astype(np.uint16)


def decode_blocks(payload: np.ndarray, block_bytes: np.ndarray, segment_bits: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of consecutive blocks that make up ``payload``."""
    padded = np.concatenate([payload, np.zeros(4, np.uint8)]).astype(np.uint32)
    window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    segments = np.full(len(block_bytes), BLOCK // SEGMENT)
    segments[-1] = len(segment_bits) - segments[:-1].sum()
    first = np.cumsum(segments) - segments
    before = np.cumsum(segment_bits.astype(np.int64)) - segment_bits
    at = before - np.repeat(before[first], segments) + np.repeat((np.cumsum(block_bytes) - block_bytes) * 8, segments)
    out = np.empty((SEGMENT, len(at)), np.uint32)
    last = len(payload)
    for k in range(SEGMENT):
        if k and k == n - (len(at) - 1) * SEGMENT:
            at = at[:-1]  # the last segment may be shorter
        entry = table[window[np.minimum(at >> 3, last)] >> (32 - LONGEST - (at & 7)).astype(np.uint32) & np.uint32((1 << LONGEST) - 1)]
        out[k, :len(at)] = entry >> np.uint32(5)
        at = at + (entry & np.uint32(31))
    return out.T.ravel()[:n]


def tokenised(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Documents in ascending order over the tasks: doc_id, part, start there, and 32- or 16-bit ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in bytetext.slices(batches):
            own = encoder(vocabulary)
            ids, first = own.encode(batch.column("text").to_pylist())
            ids = np.insert(ids, first[1:], np.uint32(end_id)).astype(np.uint16 if len(own.starts_with_space) <= 1 << 16 else np.uint32)
            first = first + np.arange(len(first))
            data = [ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.full(len(data), part, np.int32)), pa.array(start + first[:-1]),
                                   pa.array(np.full(len(data), ids.itemsize, np.int32)), pa.array(data, pa.binary())], ["doc_id", "part", "start", "width", "ids"])
            start += int(first[-1])
        end_task()

    kind = dict(docs.dtypes)["doc_id"]
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(run, f"doc_id {kind}, part int, start long, width int, ids binary")


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytetext.buffer_of(batch.column("ids"))
    width = batch.column("width")[0].as_py()
    return np.frombuffer(data.tobytes(), f"<u{width}").astype(np.uint32), offsets // width


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in bytetext.slices(batches, "ids"):
        more = np.bincount(_ids(batch)[0], minlength=len(counts))
        more[:len(counts)] += counts
        counts = more
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every document (a null text is empty) and an end id after each, into files under ``path``.

    Rows that share a doc_id are neighbours, ordered by their text's hash; a null doc_id comes first.
    """
    table = stored(tokenised(docs, vocabulary, end_id), "token-ids")
    total = {r.id: r.n for r in table.select("width", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    counts = np.zeros(max(total, default=0) + 1, np.int64)
    counts[list(total)] = list(total.values())
    lengths = code_lengths(counts)
    # One number per task that tokenised: the ids before it.
    sizes = table.groupBy("part").agg(F.max(F.col("start") + F.octet_length("ids") / F.col("width")).cast("long").alias("n")).orderBy("part").collect()
    before = dict(zip([r.part for r in sizes], np.cumsum([0] + [r.n for r in sizes]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, file = codes(lengths), None
        for batch in bytetext.slices(batches, "ids"):
            parts = batch.column("part").to_numpy()
            for a, b in zip([0, *(np.flatnonzero(np.diff(parts)) + 1)], [*(np.flatnonzero(np.diff(parts)) + 1), len(parts)]):
                own = batch.slice(a, b - a)
                start = before[int(parts[a])] + own.column("start")[0].as_py()
                if file is not None and (file.next_start != start or file.size > FILE_BYTES):
                    yield file.finish()
                    file = None
                file = file or TokenFile(start, code, lengths)
                file.add(own)
        if file is not None:
            yield file.finish()

    write_files(table.mapInArrow(run, "content binary"), path, MAGIC)


class TokenFile:
    """A file in the making; ``start`` is the number of ids in the corpus before it."""

    def __init__(self, start: int, code: np.ndarray, lengths: np.ndarray) -> None:
        self.start = self.next_start = start
        self.code, self.lengths = code, lengths
        self.blocks, self.bits, self.doc_ids, self.counts = [], [], [], []
        self.waiting, self.size = np.zeros(0, np.uint32), 0

    def add(self, documents: pa.RecordBatch) -> None:
        ids, first = _ids(documents)
        self.doc_ids.append(documents.column("doc_id"))
        self.counts.append(np.diff(first))
        self.next_start += len(ids)
        self.waiting = np.concatenate([self.waiting, ids])
        while len(self.waiting) >= BLOCK:
            self._block(self.waiting[:BLOCK])
            self.waiting = self.waiting[BLOCK:]

    def _block(self, ids: np.ndarray) -> None:
        data, bits = encode_block(ids, self.code, self.lengths)
        self.blocks.append(data)
        self.bits.append(bits)
        self.size += len(data)

    def finish(self) -> pa.RecordBatch:
        if len(self.waiting):
            self._block(self.waiting)
        doc_ids = pa.chunked_array(self.doc_ids).combine_chunks()
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        directory = pa.record_batch(
            [pa.array([self.start]), one(doc_ids), one(pa.array(np.concatenate(self.counts))), one(pa.array([len(b) for b in self.blocks], pa.int64())),
             one(pa.array(np.concatenate(self.bits))), one(pa.array(self.lengths))],
            ["start", "doc_id", "n_tokens", "block_bytes", "segment_bits", "code_lengths"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, directory.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(directory)
        tail = sink.getvalue().to_pybytes()
        return pa.record_batch([pa.array([b"".join([*self.blocks, tail, len(tail).to_bytes(8, "little")])], pa.binary())], ["content"])


def read_token_file(content: bytes, blocks_at_once: int = 16) -> Iterator[tuple[object, int, np.ndarray]]:
    """The documents of a file: doc_id, ids in the corpus before it, and its ids."""
    if content[-len(MAGIC):] != MAGIC:
        raise ValueError("not a file of Huffman-coded token ids")
    end = len(content) - len(MAGIC) - 8
    size = int.from_bytes(content[end:end + 8], "little")
    directory = pa.ipc.open_stream(pa.py_buffer(content)[end - size:end]).read_next_batch()
    values = {name: directory.column(name).values for name in directory.schema.names if name != "start"}
    start, count = directory.column("start")[0].as_py(), values["n_tokens"].to_numpy()
    block_bytes, bits = values["block_bytes"].to_numpy(), values["segment_bits"].to_numpy()
    table, payload = decoding_table(values["code_lengths"].to_numpy()), np.frombuffer(content, np.uint8, end - size)
    total, at, document, waiting = int(count.sum()), 0, 0, np.zeros(0, np.uint32)
    names = values["doc_id"].to_pylist()
    for k in range(0, len(block_bytes), blocks_at_once):
        own = block_bytes[k:k + blocks_at_once]
        n = min(total - k * BLOCK, len(own) * BLOCK)
        segments = bits[k * BLOCK // SEGMENT:k * BLOCK // SEGMENT + -(-n // SEGMENT)]
        waiting = np.concatenate([waiting, decode_blocks(payload[at:at + int(own.sum())], own, segments, n, table)])
        at += int(own.sum())
        used = 0
        while document < len(count) and used + count[document] <= len(waiting):
            yield names[document], start, waiting[used:used + count[document]]
            start, used, document = start + int(count[document]), used + int(count[document]), document + 1
        waiting = waiting[used:]


def read_token_files(spark: SparkSession, path: str, id_type: str = "long", digest: bool = False) -> DataFrame:
    """Every document in the files under ``path``: doc_id, start, n_tokens and its ids (32-bit, little-endian), or only their crc32."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[tuple] = []
                for doc_id, start, ids in read_token_file(content.as_py()):
                    data = ids.astype("<u4").tobytes()
                    rows.append((doc_id, start, len(ids), zlib.crc32(data) if digest else data))
                    if len(rows) == 2000:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [ID_TYPES[id_type], pa.int64(), pa.int64(), pa.int64() if digest else pa.binary()]
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["doc_id", "start", "n_tokens", last])

    last = "ids_crc32" if digest else "ids"
    return read_files(spark, path).select("content").mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, {last} {'long' if digest else 'binary'}")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files, read them back, and return place and checksum of each."""
    path = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_vocabulary())
    return read_token_files(spark, path, digest=True)
