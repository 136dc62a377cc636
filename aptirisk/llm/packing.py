"""Pack tokenised documents into fixed-length training sequences, best two fit.

Only lengths decide where a piece goes, and there are at most ``capacity`` of them. So the
plan is made from the global count of pieces per length: fill a sequence greedily with the
longest pieces that fit, then replace its smallest one by two unpacked pieces that fill
the widened gap more tightly, and repeat that pattern as often as the counts allow. This
gives the packing of all documents at once at a cost that does not grow with them. The
pieces then find their place by their rank among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.tokens import encoder, end_task, read_vocabulary
from aptirisk.llm.workspace import stored

CAPACITY = 2048
END_ID = 0


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of each document and an end id, cut into pieces of at most ``capacity``.

    Only longer documents are cut; then all pieces but the first are full. ``ids`` holds
    little-endian unsigned 32-bit numbers. ``part`` and ``nth`` number pieces of equal
    length within the task that made them. A null text counts as empty, repeated rows as
    documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in bytetext.slices(batches):
            ids, first = encoder(vocabulary).encode(batch.column("text").to_pylist())
            n = np.diff(first) + 1
            ids = np.insert(ids, first[1:], np.uint32(end_id))
            count = -(-n // capacity)
            row = np.repeat(np.arange(len(n)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            full = (count[row] - piece) * capacity  # ids from the end of the document, but for the first piece
            start = np.maximum(n[row] - full, 0)
            length = n[row] - np.maximum(full - capacity, 0) - start
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(row), np.int64)
            nth[order] = seen[ranked] + np.arange(len(row)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(length, minlength=capacity + 1)
            edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data,
                                   pa.array(np.full(len(row), part, np.int32)), pa.array(nth)],
                                  ["doc_id", "piece", "start", "length", "ids", "part", "nth"])
        end_task()

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary, part int, nth long")


def _fill(count: np.ndarray, capacity: int) -> list[int]:
    """The lengths in the next sequence, given how many pieces of each length are left."""
    left, gap, chosen = count.copy(), capacity, []
    lengths = np.arange(len(count))
    while len(fits := np.flatnonzero(left[:gap + 1])):
        chosen.append(int(fits[-1]))
        left[chosen[-1]] -= 1
        gap -= chosen[-1]
    while gap and len(chosen) > 1:
        smallest = min(chosen)
        room = gap + smallest
        longest = np.maximum.accumulate(np.where(left > 0, lengths, 0))[:room + 1]  # that fits in so much room
        first = np.flatnonzero(left[:room + 1])
        second = longest[room - first]
        second = np.where((second == first) & (left[first] < 2), longest[np.maximum(second - 1, 0)], second)
        total = np.where(second > 0, first + second, 0)
        if not len(total) or total.max() <= smallest:
            break
        best = int(total.argmax())
        chosen.remove(smallest)
        left[smallest] += 1
        for length in (int(first[best]), int(second[best])):
            chosen.append(length)
            left[length] -= 1
        gap = room - int(total[best])
    return sorted(chosen, reverse=True)


def plan(count: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first rank, sequence of that rank, offset).

    A row holds from its first rank up to the next row's; each further rank goes to the next sequence.
    """
    left, rank, sequence, rows = count.copy(), np.zeros(len(count), np.int64), 0, []
    while left.any():
        chosen = _fill(left, capacity)
        used, need = np.unique(chosen, return_counts=True)
        times = int((left[used] // need).min())
        offset = 0
        for length in chosen:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        left[used] -= times * need
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def place(made: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``made`` (a stored table of pieces) with sequence_id and the offset of each piece there."""
    groups = made.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[r.length] = r.n
    rows = plan(counts, capacity)
    keys = (rows[:, 0] << 44) + rows[:, 1]
    before = groups.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    columns = [c for c in made.columns if c not in ("part", "nth")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(rows[row, 2] + rank - rows[row, 1]), pa.array(rows[row, 3])],
                                  [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"{c} {dict(made.dtypes)[c]}" for c in columns)
    ranked = made.join(before, ["length", "part"]).select(*columns, (F.col("nth") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their token ids, sequence and offset."""
    return place(stored(pieces(docs, vocabulary, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    made = pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
    return place(stored(made.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "nth"), "pieces"))
