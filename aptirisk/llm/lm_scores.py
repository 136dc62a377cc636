"""Language-model scores by stupid backoff, from n-gram counts of the corpus itself.

Documents are taken in batches of a few megabytes. A batch lists its distinct n-grams, of
every length up to the order, as sorted 64-bit hashes and sends each range of hashes to the
task that counts it for the whole corpus. The counts return in the order they were asked
for, so they need no hashes, and meet the texts of the batch, which are scored there. No
task holds the vocabulary, and a frequent n-gram is one entry per batch.

An n-gram that only one document holds says nothing about others, so it backs off to the
n-gram without its first word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.workspace import stored

ORDER = 2
BACKOFF = 0.4
BATCH_BYTES = 8 << 20  # text whose n-grams are counted together before they are sent
RANGE_BYTES = 32 << 20  # text per range of hashes and word of the order
EDGE = np.uint64(0x5851F42D4C957F2D)  # stands for a document's edge among the word hashes

# Who holds an n-gram: rows without an id, several documents, one document with one row, or (other values) the hash of a repeated id.
NOBODY, SEVERAL, ONE = 0, 1, 2
_TOP = np.uint64(1 << 63)
_MOST = np.uint64((1 << 64) - 1)
_ROWS = "range int, batch long, n int, grams binary, counts binary, holders binary, texts binary"
_COLUMNS = ["range", "batch", "n", "grams", "counts", "holders", "texts"]


def ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The first token of each text (and the end), and per length the n-grams' last tokens and hashes.

    A text's tokens are an edge, its words and another edge; the first edge is only context.
    """
    data, offsets = bytetext.buffer_of(texts)
    starts, ends, first = bytetext.spans(data, offsets, bytetext.WORD_BYTES)
    words = bytetext.span_hashes(data, starts, ends, bytetext.LOWER_VALUES)
    first = first + 2 * np.arange(len(first))
    tokens = np.full(first[-1], EDGE, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[first[:-1]] = inner[first[1:] - 1] = False
    tokens[inner] = words
    behind = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))  # tokens before this one
    grams, at, hashes = bytetext.mix(tokens), [np.flatnonzero(behind)], []
    hashes.append(grams[at[0]])
    for n in range(2, order + 1):
        grams[1:] = bytetext.mix(grams[:-1] + tokens[1:])
        at.append(np.flatnonzero(behind >= n - 1))
        hashes.append(grams[at[-1]])
    return first, at, hashes


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, compressed: high bytes of small numbers take no room."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _ask(batches: Iterator[pa.RecordBatch], order: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Per batch of documents a row with its texts, and one for each range of hashes with n-grams, counts and holders."""
    number = TaskContext.get().partitionId() << 32
    for batch in bytetext.slices(batches, size=BATCH_BYTES):
        first, at, hashes = ngrams(batch.column("text"), order)
        holder = batch.column("holder").to_numpy().view(np.uint64)
        own = np.where(holder == ONE, np.arange(len(holder), dtype=np.uint64) + np.uint64(ONE), holder)
        own = np.repeat(own, np.diff(first))[np.concatenate(at)]
        grams = np.concatenate(hashes)
        by_gram = np.argsort(grams)
        grams, own = grams[by_gram], own[by_gram]
        begin = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        grams, counts = grams[begin], np.diff(np.append(begin, len(grams))).astype(np.int32)
        high = np.maximum.reduceat(own, begin)
        low = np.minimum.reduceat(np.where(own == NOBODY, _MOST, own), begin)
        holders = np.where(low < high, np.uint64(SEVERAL), np.where((high == NOBODY) | (high >= _TOP), high, np.uint64(ONE)))
        cuts = np.searchsorted((grams >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
        sink = pa.BufferOutputStream()
        texts = batch.select(["doc_id", "text"])
        with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(texts)
        rows = [(number % ranges, number, 0, None, None, None, sink.getvalue().to_pybytes())]
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                steps = np.diff(grams[a:b], prepend=np.uint64(0))
                rows.append((k, number, b - a, _packed(steps), _packed(counts[a:b]), _packed(holders[a:b]), None))
        yield _batch(rows)
        number += 1


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], _COLUMNS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each row of n-grams with their counts in the corpus, doubled, plus one where several documents hold them."""
    asked, parts = [], ([], [], [])
    for batch in batches:
        for row in batch.to_pylist():
            if row["grams"] is None:
                yield _batch([tuple(row[c] for c in _COLUMNS)])
                continue
            holders = _unpacked(row["holders"], row["n"], np.uint64)
            asked.append((row["range"], row["batch"]))
            parts[0].append(np.cumsum(_unpacked(row["grams"], row["n"], np.uint64), dtype=np.uint64))
            parts[1].append(_unpacked(row["counts"], row["n"], np.int32))
            # One document of this batch is another than one of the next.
            parts[2].append(np.where(holders == ONE, np.uint64(row["batch"] + ONE), holders))
    if not asked:
        return
    ends = np.cumsum([len(p) for p in parts[0]])
    grams, counts, holders = (np.concatenate(p) for p in parts)
    parts = None
    by_gram = np.argsort(grams)
    grams = grams[by_gram]
    begin = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    holders = holders[by_gram]
    high = np.maximum.reduceat(np.where(holders == SEVERAL, _MOST, holders), begin)
    low = np.minimum.reduceat(np.where(holders == NOBODY, _MOST, holders), begin)
    total = np.add.reduceat(counts[by_gram], begin, dtype=np.int64)
    answers = np.empty(len(grams), np.int64)
    answers[by_gram] = np.repeat(2 * total + (low < high), np.diff(np.append(begin, len(grams))))
    for (k, number), a, b in zip(asked, [0, *ends[:-1]], ends):
        yield _batch([(k, number, b - a, None, _packed(answers[a:b]), None, None)])


def _weigh(rows: pa.Table, order: int, backoff: float) -> pa.Table:
    """Score the texts of one batch: tokens, those scored by their own frequency alone, and the sum of logarithms.

    The number of all tokens, by which own frequencies are divided, is left out.
    """
    rows = sorted(rows.to_pylist(), key=lambda r: r["range"])
    texts = pa.ipc.open_stream(next(r["texts"] for r in rows if r["texts"] is not None)).read_next_batch()
    answers = np.concatenate([_unpacked(r["counts"], r["n"], np.int64) for r in rows if r["counts"] is not None])
    first, at, hashes = ngrams(texts.column("text"), order)
    answers = answers[np.unique(np.concatenate(hashes), return_inverse=True)[1]]
    logs, shared = np.log(answers >> 1), answers & 1 == 1
    value, alone = np.zeros(first[-1]), np.ones(first[-1])
    alone[first[:-1]] = 0
    before, done = np.zeros(first[-1]), 0
    for n, own in enumerate(at):
        log, several = logs[done:done + len(own)], shared[done:done + len(own)]
        done += len(own)
        if n:
            value[own] = np.where(several, log - before[own - 1], value[own] + np.log(backoff))
            alone[own[several]] = 0
        else:
            value[own] = log
        before[own] = log
        if not n:
            before[first[:-1]] = before[first[1:] - 1]
    sums = [np.add.reduceat(x, first[:-1]) for x in (alone, value)]
    return pa.table([texts.column("doc_id"), pa.array(np.diff(first) - 1), pa.array(sums[0].astype(np.int64)), pa.array(sums[1])],
                    ["doc_id", "n_tokens", "n_alone", "value"])


def _with_holders(docs: DataFrame) -> DataFrame:
    """doc_id, text and holder: which document a row belongs to, told apart only where an id is repeated."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id", F.lit(True).alias("again"))
    docs = docs.select("doc_id", "text")
    # Batches are numbered by the order of rows, which a stored table keeps when a task runs again and a join may not.
    docs = docs.withColumn("again", F.lit(False)) if repeated.isEmpty() else stored(docs.join(repeated, "doc_id", "left"), "repeated-ids")
    several_rows = F.xxhash64("doc_id").bitwiseOR(F.lit(-1 << 63))
    return docs.select("doc_id", "text", F.when(F.col("doc_id").isNull(), NOBODY).when(F.col("again"), several_rows).otherwise(ONE).cast("long").alias("holder"))


def score(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """Per doc_id: n_tokens (words and one edge), log_score (natural logarithm, summed) and its mean per token.

    A null or empty text has one token, the edge. Rows with the same doc_id, or none, are scored
    together; rows without one do not count as a further document that holds an n-gram.
    """
    kind = dict(docs.dtypes)["doc_id"]
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ranges = 1 + size * order // RANGE_BYTES
    asked = _with_holders(docs).mapInArrow(lambda batches: _ask(batches, order, ranges), _ROWS)
    answered = asked.repartitionById(ranges, F.col("range")).mapInArrow(_count, _ROWS)
    weighed = answered.select("range", "batch", "n", "counts", "texts").groupBy("batch").applyInArrow(
        lambda rows: _weigh(rows, order, backoff), f"doc_id {kind}, n_tokens long, n_alone long, value double")
    parts = stored(weighed, "language-model-scores")
    tokens = parts.agg(F.sum("n_tokens")).first()[0] or 1
    summed = parts.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), (F.sum("value") - F.sum("n_alone") * float(np.log(tokens))).alias("log_score"))
    return summed.withColumn("mean_log_score", F.col("log_score") / F.col("n_tokens"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document's words follow each other by the counts of the whole corpus."""
    return score(spark.read.parquet(f"{data_dir}/documents.parquet"))
