"""Substring deduplication over sliding runs of sentences.

Every run of several consecutive sentences is hashed; runs that occur more than once
anywhere in the corpus are found by one aggregate; and the sentences of every occurrence
but the first are cut. Long sentences are divided at words their hash selects, so a
passage that starts in the middle of a sentence still falls into the same parts. Only
hashes and positions are shuffled for the search; the texts are joined once with the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.naming import free_names

MIN_SENTENCES = 3
MIN_WORDS = 20
DIVIDE_ONE_IN = 8  # words after which a sentence is divided, on average

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def runs(texts: pa.Array, min_sentences: int, min_words: int) -> tuple[np.ndarray, ...]:
    """All runs of sentences: hash, first and last byte, and each document's first run.

    From each sentence starts, and on each sentence ends, the shortest run with ``min_sentences``
    sentences and ``min_words`` words that fits into the text; so runs cover every sentence of a
    repeated passage. A text with fewer sentences but enough words is one run.
    """
    data, offsets = bytetext.buffer_of(texts)
    starts, ends, first = bytetext.spans(data, offsets, bytetext.NOT_WHITESPACE)
    words = bytetext.span_hashes(data, starts, ends, bytetext.LOWER_VALUES)
    n = len(words)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    last = np.zeros(n, bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    lines = np.cumsum(data == 0x0A)
    next_start = np.append(starts[1:], len(data))
    line_ends = np.zeros(n, bool)
    if n:
        line_ends = lines[np.minimum(next_start, len(data)) - 1] > lines[ends - 1]
    closes = last | line_ends | _ENDS[data[ends - 1]] | (words % np.uint64(DIVIDE_ONE_IN) == 0)
    close = np.flatnonzero(closes)  # last word of each sentence
    open_ = np.concatenate([[0], close[:-1] + 1]).astype(np.int64)[:len(close)]
    k = np.arange(len(close))
    final = np.maximum(k + min_sentences - 1, np.searchsorted(close, open_ + min_words - 1))
    whole = final < len(close)
    whole[whole] = document[close[final[whole]]] == document[open_[whole]]
    # The shortest run that ends on a sentence, where that is not the shortest from its start.
    start = np.minimum(k - min_sentences + 1, np.searchsorted(open_, close - min_words + 1, "right") - 1)
    more = start >= 0
    more[more] = document[open_[start[more]]] == document[close[more]]
    more[more] = final[start[more]] != k[more]
    sentences = np.searchsorted(close, first)
    short = np.flatnonzero((np.diff(sentences) > 0) & (np.diff(sentences) < min_sentences) & (np.diff(first) >= min_words))
    begin = np.concatenate([open_[whole], open_[start[more]], first[short]])
    end = np.concatenate([close[final[whole]], close[more], first[short + 1] - 1])
    order = np.lexsort((end, begin))
    begin, end = begin[order], end[order]
    hashes = bytetext.span_hashes(words, begin, end + 1)
    return hashes, starts[begin], ends[end], np.searchsorted(begin, first)


def _document_ranks(batch: pa.RecordBatch) -> np.ndarray:
    """Each row's place in the order of doc_id (null last), then version; equal rows share one."""
    names = list(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version"))))
    ranks = {name: k for k, name in enumerate(sorted(set(names), key=lambda x: (x[0] is None, x[0] is not None and x[0], x[1])))}
    return np.array([ranks[name] for name in names], np.int64)


def _known_repeats(hashes: np.ndarray, document: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Which runs also occur in a smaller document, or earlier in their own; rows of one document have equal ``document``."""
    again = np.flatnonzero(bytetext.repeated(hashes))
    order = again[np.lexsort((number[again], document[again], hashes[again]))]
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    out = np.zeros(len(hashes), bool)
    out[order] = (document[order] != document[first]) | (number[order] != number[first])
    return out


def _places(docs: DataFrame, min_sentences: int, min_words: int) -> DataFrame:
    """Every run's hash, doc_id, version (hash of the whole text) and number, and whether it is known to be a repeat.

    Repeats among the documents read together are found at once. They take part in the search no
    more and get a hash that spreads them, so a very common passage is a few rows from each task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches):
            hashes, _, _, first = runs(batch.column("text"), min_sentences, min_words)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            number = np.arange(len(row)) - first[row]
            known = _known_repeats(hashes, _document_ranks(batch)[row], number)
            hashes[known] = bytetext.mix(hashes[known] + number[known].astype(np.uint64) + (row[known].astype(np.uint64) << np.uint64(32)))
            at = pa.array(row)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), batch.column("doc_id").take(at), batch.column("version").take(at),
                                   pa.array(number.astype(np.int32)), pa.array(known)], ["hash", "doc_id", "version", "number", "known"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        run, f"hash long, doc_id {kind}, version long, number int, known boolean")


def repeated_runs(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document with repeats: its id, version and the numbers of the runs that also occur earlier.

    The first occurrence is that with the smallest doc_id (null last), then version, then number. Rows equal
    in doc_id and text count as one document.
    """
    order = Window.partitionBy("hash").orderBy("known", F.col("doc_id").asc_nulls_last(), "version", "number")
    places = _places(docs, min_sentences, min_words).withColumn("place", F.rank().over(order))
    return places.where(F.col("known") | (F.col("place") > 1)).groupBy("doc_id", "version").agg(F.collect_set("number").alias("runs"))


def cut(texts: pa.Array, found: list[list[int] | None], min_sentences: int, min_words: int) -> tuple[pa.Array, list[int], list[int]]:
    """Texts without the sentences of the found runs, and the words and bytes that went."""
    out, words_cut, bytes_cut = texts.to_pylist(), [0] * len(texts), [0] * len(texts)
    affected = [k for k, own in enumerate(found) if own]
    if not affected:
        return texts, words_cut, bytes_cut
    some = texts.take(pa.array(affected))
    _, begin, end, first = runs(some, min_sentences, min_words)
    data, offsets = bytetext.buffer_of(some)
    for k, row in enumerate(affected):
        own = first[k] + np.array(sorted(found[row]))
        a, b = begin[own], np.maximum.accumulate(end[own])
        apart = np.flatnonzero(a[1:] > b[:-1])  # runs that overlap make one cut
        a, b = a[np.concatenate([[0], apart + 1])], b[np.append(apart, len(b) - 1)]
        kept = [data[x:y].tobytes().decode().strip() for x, y in zip([offsets[k], *b], [*a, offsets[k + 1]])]
        out[row] = "\n".join(p for p in kept if p)
        words_cut[row] = sum(len(data[x:y].tobytes().split()) for x, y in zip(a, b))
        bytes_cut[row] = int((b - a).sum())
    return pa.array(out, texts.type), words_cut, bytes_cut


def remove_repeats(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS, report: bool = False) -> DataFrame:
    """``docs`` with every repeated run of sentences cut wherever it is not the first; all columns and rows stay.

    A line end takes the place of a cut. Texts without repeats stay as they are, null and empty
    ones too; a text that is one long repeat becomes empty. With ``report`` the result has only
    doc_id, the text, and the words and bytes cut (n_words_cut, n_bytes_cut).
    """
    columns, text, schema = docs.columns, docs.columns.index("text"), docs.schema
    found = repeated_runs(docs.select("doc_id", "text"), min_sentences, min_words)
    nested = docs.select(F.struct(*columns).alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_version"))
    joined = nested.join(found, nested.id.eqNullSafe(found.doc_id) & (nested.text_version == found.version), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches, columns[text]):
            texts, words, size = cut(batch.column(text), batch.column(len(columns)).to_pylist(), min_sentences, min_words)
            values = batch.columns[:len(columns)]
            values[text] = texts
            if report:
                yield pa.record_batch([values[columns.index("doc_id")], texts, pa.array(words), pa.array(size)], ["doc_id", "text", "n_words_cut", "n_bytes_cut"])
            else:
                yield pa.record_batch(values, columns)

    if report:
        schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text string, n_words_cut long, n_bytes_cut long"
    return joined.select(*(F.col("document")[c].alias(c) for c in columns), F.col("runs").alias(*free_names(columns, ["runs"]))).mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds, and how much was cut."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), report=True)
