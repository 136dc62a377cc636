"""Documents resampled towards a target distribution, by the importance of their words and word pairs.

Every word and pair of consecutive words falls into a bucket by its CRC-32. How much more
often a bucket occurs in the target texts than in the corpus makes a document's weight, and
the documents with the highest weight plus random noise are drawn.

No pair is ever spelled out. The distinct words of a stretch of text, with a delimiter on either
side, form an Aho-Corasick dictionary whose payloads are a word's CRC and length. One scan emits the
payloads in order, and those of two neighbours make up the CRC of the pair.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.workspace import stored
from aptirisk.operators.history import history_order_sequence

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
STRETCH = 4 << 20  # bytes of text that share a dictionary

_PLAIN = np.where(bytetext.WORD_BYTES, bytetext.LOWER, 0x20).astype(np.uint8)  # words in lower case, spaces for the rest
_BREAK = b" \0 "  # between documents; the dictionary has it as a word without length


def _zero_byte() -> np.ndarray:
    """Tables (4 x 256, one for each byte of a CRC) that append a zero byte to what a CRC-32 stands for."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    upper = [np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3)]
    return np.stack([table, *upper])


def _append(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    parts = crc.astype("<u4").view(np.uint8).reshape(-1, 4)
    return tables[0][parts[:, 0]] ^ tables[1][parts[:, 1]] ^ tables[2][parts[:, 2]] ^ tables[3][parts[:, 3]]


_ZEROS = [_zero_byte()]  # for 1, 2, 4, 8 ... zero bytes


def composed(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from those of both and the length of the second."""
    crc = first.astype(np.uint32)
    for k in range(int(length.max(initial=0)).bit_length()):
        if k == len(_ZEROS):
            _ZEROS.append(np.stack([_append(_ZEROS[-1], table) for table in _ZEROS[-1]]))
        own = np.flatnonzero(length >> k & 1)
        crc[own] = _append(_ZEROS[k], crc[own])
    return crc ^ second


def _stretches(text: bytes) -> Iterator[str]:
    """Text in parts of about ``STRETCH`` bytes that begin and end with a delimiter."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + STRETCH)
        end = len(text) if end < 0 else end
        yield f" {text[start:end].decode()} "
        start = end


def payloads(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and length in bytes of every word, and each text's first word (one more entry than texts)."""
    data, offsets = bytetext.buffer_of(texts)
    plain = _PLAIN[data]
    emitted = [np.zeros(0, np.int64)]
    for stretch in _stretches(_BREAK.join(plain[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:]))):
        words = ahocorasick.Automaton()
        for word in set(stretch.split(" ")) - {"", "\0"}:
            content = word.encode()
            words.add_word(f" {word} ", len(content) << 32 | zlib.crc32(content))
        words.add_word(" \0 ", 0)
        words.make_automaton()
        emitted.append(np.fromiter(map(itemgetter(1), words.iter(stretch)), np.int64))
    emitted = np.concatenate(emitted)
    breaks = np.flatnonzero(emitted == 0)
    words = emitted[emitted != 0]
    first = np.concatenate([[0], breaks - np.arange(len(breaks)), [len(words)]]) if len(texts) else np.zeros(1, np.int64)
    return (words & 0xFFFFFFFF).astype(np.uint32), words >> 32, first


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and pairs, the number of the text that each is from, and each text's words."""
    crc, length, first = payloads(texts)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pair = np.flatnonzero(text[1:] == text[:-1])
    space = np.uint32(zlib.crc32(b" "))
    before = composed(crc[pair], space, np.ones(len(pair), np.int64))
    pairs = composed(before, crc[pair + 1], length[pair + 1])
    return np.concatenate([crc, pairs]) % np.uint32(buckets), np.concatenate([text, text[pair]]), np.diff(first)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket; tasks count before anything is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in bytetext.slices(batches):
            total += np.bincount(features(batch.column("text"), buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its frequency in the target over that in the corpus, rounded down."""
    n = len(corpus)
    all_corpus, all_target = float(corpus.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def _noise(seed: int) -> Column:
    """Gumbel noise times 1000, rounded down, from a hash of seed and doc_id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                   seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_features, weight, score and its rank among those drawn (null for the others).

    Drawn are the highest scores, ``percent`` of the rows with at least ``min_words`` words; ties go to the
    smaller doc_id (null last). Adding noise of this kind to logarithmic weights draws without replacement, in
    proportion to the weights. Null and empty texts have no features and weight 0. Repeated rows are ranked one
    by one, with the same noise. An empty target or corpus counts as one in which all buckets are equally frequent.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches):
            bucket, text, n_words = features(batch.column("text"), buckets)
            n = np.bincount(text, minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, text, gain[bucket])
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                  ["doc_id", "n_words", "n_features", "weight"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_features long, weight long"
    scored = stored(docs.select("doc_id", "text").mapInArrow(weigh, schema).withColumn("score", F.col("weight") + _noise(seed)), "importance")
    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(long_enough).count() // 100
    ordered = history_order_sequence(scored.where(long_enough), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    columns = ["doc_id", "n_features", "weight", "score"]
    return ordered.select(*columns, F.when(F.col("seq") <= drawn, F.col("seq")).alias("rank")).union(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, **settings: int) -> DataFrame:
    """The rows of ``docs`` that ``rank_documents`` draws, all columns unchanged; rows that share a drawn doc_id come together."""
    drawn = rank_documents(docs, target, percent, **settings).where("rank is not null").select(F.struct("doc_id").alias("key")).distinct()
    nested = docs.select(F.struct(*docs.columns).alias("document"), F.struct("doc_id").alias("key"))
    return nested.join(drawn, "key", "left_semi").select("document.*")


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(docs, target)
