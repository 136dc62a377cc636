"""A quality classifier taught by overlapping heuristics instead of labels.

Each heuristic votes good, bad or nothing on a document. Expectation-maximisation over the
counts of all vote patterns in the corpus estimates how accurate every heuristic is, and
from that how likely each pattern means a good document. These posteriors are the weighted
labels on which a linear scorer over hashed words and word shapes is trained. Its weights
are one bounded array, so scoring a document is a look-up per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.quality_rules import measure

MAX_TAUGHT = 20_000  # documents the scorer is trained on, at most about
BUCKET_BITS = 13  # of hashed words, and as many of word shapes
STEPS, RATE, PENALTY = 100, 0.2, 1e-6  # of the training
NONE, BAD, GOOD = 0, 1, 2
#: Per heuristic: a measure, the bound beyond which it votes bad, and the one within which it votes good.
HEURISTICS = {
    "words": ("least", 20, 50),
    "repeated words, share": ("most", 0.30, 0.05),
    "symbols per word": ("most", 0.10, 0.03),
    "repeated lines": ("most", 3, 0),
    "common words, share": ("least", 0.06, 0.15),
    "word length": ("most", 12, 8),
    "punctuation and symbols, share": ("most", 0.15, 0.06),
}


def votes(texts: pa.Array) -> np.ndarray:
    """One column per heuristic: GOOD, BAD or NONE. A text without words gets only the vote on its length."""
    m = measure(texts)
    n = np.maximum(m["n_words"], 1)
    sizes = bytetext.byte_counts(*bytetext.buffer_of(texts))
    marks = sizes[:, ~bytetext.WORD_BYTES & ~bytetext.WHITESPACE].sum(1) / np.maximum(sizes.sum(1), 1)
    values = [m["n_words"], m["n_repeat_words"] / n, m["n_symbols"] / n, m["n_dup_lines"], 1 - m["common"][:, -1], m["word_chars"] / n, marks]
    out = np.zeros((len(texts), len(HEURISTICS)), np.int64)
    for k, (value, (side, bad, good)) in enumerate(zip(values, HEURISTICS.values())):
        out[:, k] = np.where(value < bad if side == "least" else value > bad, BAD, np.where(value >= good if side == "least" else value <= good, GOOD, NONE))
    out[m["n_words"] == 0, 1:] = NONE
    return out


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The votes on each document as digits of one number in base 3."""
    for batch in bytetext.slices(batches):
        cast = votes(batch.column("text"))
        yield pa.record_batch([*batch.columns[:-1], pa.array(cast @ 3 ** np.arange(cast.shape[1]))], [*batch.schema.names[:-1], "pattern"])


def good_share(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each pattern means a good document, and each heuristic's accuracy on bad and good ones.

    ``patterns`` has one row per distinct pattern. Heuristics are taken as independent given the quality.
    """
    good, bad = (patterns == GOOD).astype(float), (patterns == BAD).astype(float)
    accuracy, prior = np.full((2, patterns.shape[1]), 0.8), 0.7
    for _ in range(rounds):
        for_good = np.log(prior) + good @ np.log(accuracy[1]) + bad @ np.log(1 - accuracy[1])
        for_bad = np.log(1 - prior) + bad @ np.log(accuracy[0]) + good @ np.log(1 - accuracy[0])
        posterior = 1 / (1 + np.exp(np.clip(for_bad - for_good, -500, 500)))
        weight = np.stack([(1 - posterior) * counts, posterior * counts])
        right = np.stack([weight[0] @ bad, weight[1] @ good])
        # Two made-up right votes and one wrong one keep a heuristic that never votes near its start.
        accuracy = np.clip((right + 2) / (weight @ (good + bad) + 3), 0.05, 0.999)
        prior = np.clip((weight[1].sum() + 2) / (counts.sum() + 3), 0.01, 0.99)
    return posterior, accuracy


def _shape_bytes() -> np.ndarray:
    """Letters as a, digits as 9; other bytes stand for themselves."""
    out = np.arange(256, dtype=np.uint8)
    out[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = ord("a")
    out[0x30:0x3A] = ord("9")
    return out


_SHAPES = _shape_bytes()


def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of every hashed word and word shape.

    A shape has one sign for each run of letters, of digits or of the same mark. The values of
    a text's words have length 1 as a vector, and so have those of its shapes.
    """
    data, offsets = bytetext.buffer_of(texts)
    starts, ends, first = bytetext.spans(data, offsets, bytetext.NOT_WHITESPACE)
    shapes = _SHAPES[data]
    keep = np.ones(len(data), bool)
    keep[1:] = shapes[1:] != shapes[:-1]
    keep[starts] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    kinds = [bytetext.span_hashes(data, starts, ends, bytetext.LOWER_VALUES), bytetext.span_hashes(shapes[keep], place[starts], place[ends], bytetext.BYTE_VALUES)]
    document = np.repeat(np.arange(len(texts)), np.diff(first))
    out = []
    for k, hashes in enumerate(kinds):
        cells = (document << (BUCKET_BITS + 1)) | (k << BUCKET_BITS) | (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        cells, n = np.unique(cells, return_counts=True)
        own = cells >> (BUCKET_BITS + 1)
        out.append((own, cells & ((2 << BUCKET_BITS) - 1), n / np.sqrt(np.bincount(own, n.astype(float) ** 2, len(texts)))[own]))
    return tuple(np.concatenate(x) for x in zip(*out))


def linear_score(document: np.ndarray, bucket: np.ndarray, value: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The last weight is the constant."""
    return 1 / (1 + np.exp(-np.clip(np.bincount(document, value * weights[bucket], n) + weights[-1], -30, 30)))


def train(document: np.ndarray, bucket: np.ndarray, value: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on labels between 0 and 1, by gradient steps scaled per weight (Adam)."""
    weights = np.zeros((2 << BUCKET_BITS) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        error = linear_score(document, bucket, value, weights, len(good)) - good
        gradient = np.append(np.bincount(bucket, value * error[document], len(weights) - 1), error.sum()) / len(good) + PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _taught(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its vote pattern, buckets and values."""
    for batch in bytetext.slices(batches):
        texts = batch.column("text")
        cast = votes(texts)
        document, bucket, value = hashed(texts)
        order = np.argsort(document, kind="stable")
        edges = np.searchsorted(document[order], np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(x[order].astype(kind))) for x, kind in ((bucket, np.int32), (value, np.float32))]
        yield pa.record_batch([pa.array(cast @ 3 ** np.arange(cast.shape[1])), *lists], ["pattern", "bucket", "value"])


def fit(docs: DataFrame, max_taught: int = MAX_TAUGHT) -> np.ndarray:
    """The scorer's weights.

    Vote patterns are counted over all documents; the scorer then learns from a sample of at
    most about ``max_taught``. Without documents all weights are 0.
    """
    counted = docs.select("text").mapInArrow(_patterns, "pattern long").groupBy("pattern").agg(F.count("*").alias("n")).orderBy("pattern").collect()
    if not counted:
        return np.zeros((2 << BUCKET_BITS) + 1)
    keys, counts = np.array([r.pattern for r in counted]), np.array([r.n for r in counted], float)
    posterior, _ = good_share(keys[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3, counts)
    every = max(1, -(-int(counts.sum()) // max_taught))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0).select("text")
    rows = sample.mapInArrow(_taught, "pattern long, bucket array<int>, value array<float>").toArrow()
    bucket, value = (rows[c].combine_chunks() for c in ("bucket", "value"))
    document = np.repeat(np.arange(rows.num_rows), pa.compute.list_value_length(bucket).to_numpy(zero_copy_only=False))
    good = posterior[np.searchsorted(keys, rows["pattern"].to_numpy())]
    return train(document, bucket.flatten().to_numpy(), value.flatten().to_numpy(), good)


def score(docs: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and kept (0.5 or more) of every row; null and empty texts get the scorer's constant."""
    weights = fit(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches):
            value = linear_score(*hashed(batch.column("text")), weights, batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(value), pa.array(value >= 0.5)], ["doc_id", "score", "kept"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double, kept boolean")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the weakly taught scorer."""
    return score(spark.read.parquet(f"{data_dir}/documents.parquet"))
