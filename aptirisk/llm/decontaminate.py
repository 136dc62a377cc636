"""Benchmark decontamination by word windows.

The benchmark's normalised word windows form a hash set that every task holds; each
document is scanned once against it and every hit is confirmed on the words themselves.
The set's size is checked: a benchmark of more than ``BLOCK_BYTES`` of text is dealt to
blocks of items. The documents are scanned for one block after the other, so tasks hold one
block at a time, and only what was found is stored and joined to the documents at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aptirisk.llm import bytetext
from aptirisk.llm.naming import free_names
from aptirisk.llm.workspace import stored

BLOCK_BYTES = 4 << 20
WINDOW_WORDS = 10


class Windows:
    """The windows of some benchmark items: ``size`` consecutive words, or a shorter item's whole text."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int) -> None:
        self.names = [name for name, _ in items]
        self.data, offsets = bytetext.buffer_of(pa.array([text for _, text in items], pa.string()))
        self.starts, self.ends, first = bytetext.spans(self.data, offsets, bytetext.WORD_BYTES)
        words = bytetext.span_hashes(self.data, self.starts, self.ends, bytetext.LOWER_VALUES)
        count, item_of = np.diff(first), np.repeat(np.arange(len(items)), np.diff(first))
        self.by_length = {}
        for length in sorted(set(np.minimum(count[count > 0], size).tolist())):
            hashes, at = bytetext.window_hashes(words, first, length)
            own = (count[item_of[at]] == length) if length < size else np.ones(len(at), bool)
            hashes, at = hashes[own], at[own]
            order = np.argsort(hashes, kind="stable")
            known, begin = np.unique(hashes[order], return_index=True)
            bits = max(16, int(8 * len(known)).bit_length())
            maybe = np.zeros(1 << bits, bool)
            maybe[known >> np.uint64(64 - bits)] = True
            self.by_length[length] = known, np.append(begin, len(order)), at[order], item_of[at[order]], maybe, np.uint64(64 - bits)
        self.phrases: dict[tuple[int, int], bytes] = {}

    def phrase(self, at: int, length: int) -> bytes:
        if (at, length) not in self.phrases:
            self.phrases[at, length] = phrase(self.data, self.starts, self.ends, at, length)
        return self.phrases[at, length]


def phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, length: int) -> bytes:
    """The words from ``at`` on, in lower case and joined by single spaces."""
    return b" ".join(data[starts[k]:ends[k]].tobytes() for k in range(at, at + length)).lower()


def find(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, np.ndarray, list[set[str]], tuple[np.ndarray, np.ndarray]]:
    """Which words lie in a benchmark window: flags per word, each document's first word, its items, and word places."""
    data, offsets = bytetext.buffer_of(texts)
    starts, ends, first = bytetext.spans(data, offsets, bytetext.WORD_BYTES)
    words = bytetext.span_hashes(data, starts, ends, bytetext.LOWER_VALUES)
    items: list[set[str]] = [set() for _ in range(len(offsets) - 1)]
    begin, end = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length, (known, groups, places, owners, maybe, shift) in windows.by_length.items():
        hashes, at = bytetext.window_hashes(words, first, length)
        likely = np.flatnonzero(maybe[hashes >> shift])
        entry = np.minimum(np.searchsorted(known, hashes[likely]), len(known) - 1)
        match = known[entry] == hashes[likely]
        found = []
        for place, k in zip(at[likely[match]].tolist(), entry[match].tolist()):
            if phrase(data, starts, ends, place, length) == windows.phrase(int(places[groups[k]]), length):
                found.append(place)
                document = int(np.searchsorted(first, place, "right")) - 1
                items[document].update(windows.names[o] for o in owners[groups[k]:groups[k + 1]] if windows.names[o] is not None)
        begin.append(np.array(found, np.int64))
        end.append(np.array(found, np.int64) + length)
    return bytetext.covered(np.concatenate(begin), np.concatenate(end), len(words)), first, items, (starts, ends)


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The items (id as text, text) in parts of at most about ``BLOCK_BYTES`` of text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES) or 1
    return [items if count == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k) for k in range(count)]


def _scanned(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
    """Words of each text, a bit per word that tells whether a window covers it, and the items found."""
    hit, first, items, _ = find(texts, windows)
    return np.diff(first), [np.packbits(hit[a:b]) for a, b in zip(first[:-1], first[1:])], items


def _found(docs: DataFrame, blocks: list[DataFrame], window_words: int) -> DataFrame:
    """Per different text with a hit in any block: its hash, the marks from each block, and all items found."""
    texts = docs.select(F.md5("text").alias("text_hash"), "text")
    parts = None
    for block in blocks:
        windows = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in block.collect()], window_words))

        def run(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in bytetext.slices(batches):
                _, masks, items = _scanned(batch.column("text"), windows.value)
                own = [k for k, mask in enumerate(masks) if mask.any()]
                yield pa.record_batch([batch.column("text_hash").take(pa.array(own, pa.int64())), pa.array([masks[k].tobytes() for k in own], pa.binary()),
                                       pa.array([sorted(items[k]) for k in own], pa.list_(pa.string()))], ["text_hash", "mask", "items"])

        part = stored(texts.mapInArrow(run, "text_hash string, mask binary, items array<string>"), "benchmark-hits")
        windows.destroy()
        parts = part if parts is None else parts.union(part)
    return parts.groupBy("text_hash").agg(F.collect_set("mask").alias("masks"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


MARKS = ["n_words", "n_hit", "hit_words", "items"]


def mark(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, list[str]]:
    """``docs`` with three more columns, whose names are returned too (they avoid the names ``docs`` has).

    They hold the number of words, how many of them lie in a benchmark window, a bit per
    word that tells which, and the ids of the items found, as sorted strings. Null or empty texts have no
    words. An item without an id marks words but is not listed; one without words marks nothing.
    """
    names = free_names(docs.columns, MARKS)
    columns, text, width = docs.columns, docs.columns.index("text"), len(docs.columns)
    schema = T.StructType([*docs.schema.fields, T.StructField(names[0], T.LongType()), T.StructField(names[1], T.LongType()),
                           T.StructField(names[2], T.BinaryType()), T.StructField(names[3], T.ArrayType(T.StringType()))])
    blocks = _blocks(benchmark)

    def result(batch: pa.RecordBatch, n_words: np.ndarray, masks: list[np.ndarray], items: list[set[str]]) -> pa.RecordBatch:
        ones = [int(np.bitwise_count(m).sum()) for m in masks]
        more = [pa.array(n_words), pa.array(ones, pa.int64()), pa.array([m.tobytes() for m in masks], pa.binary()),
                pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
        return pa.record_batch([*batch.columns[:width], *more], [*columns, *names])

    if len(blocks) == 1:
        windows = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in blocks[0].collect()], window_words))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bytetext.slices(batches):
                yield result(batch, *_scanned(batch.column(text), windows.value))

        return docs.mapInArrow(scan, schema), names

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches, columns[text]):
            data, offsets = bytetext.buffer_of(batch.column(text))
            n_words = np.diff(bytetext.spans(data, offsets, bytetext.WORD_BYTES)[2])
            masks = [np.zeros(-(-n // 8), np.uint8) for n in n_words.tolist()]
            for k, found in enumerate(batch.column(width).to_pylist()):
                for mask in found or ():
                    masks[k] |= np.frombuffer(mask, np.uint8)
            yield result(batch, n_words, masks, [set(x or ()) for x in batch.column(width + 1).to_pylist()])

    found = _found(docs, blocks, window_words)
    nested = docs.select(F.struct(*columns).alias("document"), F.md5("text").alias("text_hash")).join(found, "text_hash", "left")
    extra = free_names(columns, ["masks", "items"])
    return nested.select("document.*", F.col("masks").alias(extra[0]), F.col("items").alias(extra[1])).mapInArrow(add, schema), names


def cut(texts: pa.Array, masks: list[bytes], max_share: float) -> tuple[pa.Array, np.ndarray]:
    """Texts without their marked words, and which documents keep enough to stay."""
    data, offsets = bytetext.buffer_of(texts)
    starts, ends, first = bytetext.spans(data, offsets, bytetext.WORD_BYTES)
    out, stay = texts.to_pylist(), np.ones(len(texts), bool)
    for k, mask in enumerate(masks):
        hit = np.unpackbits(np.frombuffer(mask, np.uint8), count=int(first[k + 1] - first[k])).astype(bool)
        if hit.any():
            stay[k] = hit.mean() <= max_share
            edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
            begin, end = starts[first[k] + np.flatnonzero(edge == 1)], ends[first[k] + np.flatnonzero(edge == -1) - 1]
            pieces = zip([offsets[k], *end], [*begin, offsets[k + 1]])
            out[k] = "\n".join(p for a, b in pieces if (p := data[a:b].tobytes().decode().strip()))
    return pa.array(out, texts.type), stay


def remove_passages(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without benchmark passages: the words are cut, a line end takes their place.

    A document of which more than ``max_share`` of the words are marked goes as a whole.
    Documents without a hit stay as they are, empty and null texts too.
    """
    marked, names = mark(docs, benchmark, window_words)
    columns, text, width = docs.columns, docs.columns.index("text"), len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches):
            texts, stay = cut(batch.column(text), batch.column(width + 2).to_pylist(), max_share)
            values = batch.columns[:width]
            values[text] = texts
            yield pa.record_batch(values, columns).filter(pa.array(stay))

    return marked.mapInArrow(run, docs.schema)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat a benchmark window, and which items they come from."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    marked, (n_words, n_hit, _, items) = mark(docs.select("doc_id", "text"), benchmark)
    return marked.select("doc_id", F.col(n_words).alias("n_words"), F.col(n_hit).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col(n_hit) > 0).alias("contaminated"))
