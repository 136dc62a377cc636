"""Quality rules by distribution divergence.

Each document's histogram of character classes and of common words is compared with
the average document of each language by Jensen-Shannon distance; the nearest counts. The references are
counted over the whole corpus in a first pass; the second pass judges every document.
A document below the length guard has too few characters or words for a histogram to
mean anything, so only the base rules (length, repeated passages) decide on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import bytetext

#: Frequent function words; the corpus itself supplies how often each language uses them.
COMMON_WORDS = """
the of and to in a is that for it as was with be by on not he at are this have from or an they which you we
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach
de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou mais
de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí porque
"""
VOCABULARY = sorted(set(COMMON_WORDS.split()))
#: Classes of bytes; one character counts once, by its first byte.
CHARACTER_CLASSES = {
    "vowels": b"aeiou", "other lower case": b"bcdfghjklmnpqrstvwxyz", "upper case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789", "spaces": b" \t\r\x0b\x0c", "line ends": b"\n", "sentence marks": b".,;:!?'\"-()",
    "beyond ASCII": bytes(range(0xC0, 0x100)),
}
SYMBOLS = b"#*$%&|<>"
MIN_WORDS, MAX_REPEATED_SHARE, WINDOW = 20, 0.30, 8


@dataclass(frozen=True)
class DivergenceRule:
    """Largest distances (0 to 1) from the nearest language reference, each judged from a least number of words on.

    A language is a reference if it has at least ``min_documents`` that pass the base rules and a
    ``min_share`` of all that do, so that a few odd documents can't vouch for themselves.
    """

    max_class_distance: float = 0.30
    min_words_for_classes: int = 50
    max_word_distance: float = 0.31
    min_words_for_words: int = 150
    min_documents: int = 10
    min_share: float = 0.001


_CLASS_OF = np.full(256, len(CHARACTER_CLASSES), np.int64)
for _k, _bytes in enumerate(CHARACTER_CLASSES.values()):
    _CLASS_OF[list(_bytes)] = _k
_CHARACTER = np.ones(256, bool)
_CHARACTER[0x80:0xC0] = False  # continuation bytes
_TO_CLASS = np.zeros((256, len(CHARACTER_CLASSES) + 1), np.int64)
_TO_CLASS[np.arange(256)[_CHARACTER], _CLASS_OF[_CHARACTER]] = 1
N_CLASSES, N_WORDS = _TO_CLASS.shape[1], len(VOCABULARY) + 1


def _vocabulary_hashes() -> tuple[np.ndarray, np.ndarray]:
    data, offsets = bytetext.buffer_of(pa.array(VOCABULARY))
    hashes = bytetext.span_hashes(data, offsets[:-1], offsets[1:], bytetext.LOWER_VALUES)
    order = np.argsort(hashes)
    return hashes[order], order


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of the base rules and both histograms (relative frequencies) of each text; null reads as empty."""
    data, offsets = bytetext.buffer_of(texts)
    starts, ends, first = bytetext.spans(data, offsets, bytetext.NOT_WHITESPACE)
    words = bytetext.span_hashes(data, starts, ends, bytetext.BYTE_VALUES)
    counts = bytetext.byte_counts(data, offsets)
    n = len(offsets) - 1
    salt = bytetext.mix(np.arange(n, dtype=np.uint64))

    windows, at = bytetext.window_hashes(words, first, WINDOW)
    document = np.repeat(np.arange(n), np.diff(first))
    twice = at[bytetext.repeated(windows ^ salt[document[at]])]
    repeat_words = bytetext.per_document(bytetext.covered(twice, twice + WINDOW, len(words)), first)

    line_starts, line_ends, first_line = bytetext.spans(data, offsets, np.arange(256) != 0x0A)
    written = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)  # lines with a word
    lines = bytetext.span_hashes(data, line_starts, line_ends, bytetext.BYTE_VALUES)
    in_document = np.repeat(np.arange(n), np.diff(first_line))[written]
    distinct = np.unique(lines[written] ^ salt[in_document], return_index=True)[1]
    dup_lines = np.bincount(in_document, minlength=n) - np.bincount(in_document[distinct], minlength=n)

    classes = (counts @ _TO_CLASS).astype(float)
    plain_starts, plain_ends, plain_first = bytetext.spans(data, offsets, bytetext.WORD_BYTES)
    plain = bytetext.span_hashes(data, plain_starts, plain_ends, bytetext.LOWER_VALUES)
    known, order = _vocabulary_hashes()
    place = np.minimum(np.searchsorted(known, plain), len(known) - 1)
    bins = np.where(known[place] == plain, order[place], len(known))
    cell = np.repeat(np.arange(n), np.diff(plain_first)) * N_WORDS + bins
    common = np.bincount(cell, minlength=n * N_WORDS).reshape(n, N_WORDS).astype(float)
    return {
        "n_words": np.diff(first),
        "word_chars": counts[:, bytetext.NOT_WHITESPACE & _CHARACTER].sum(1),
        "n_symbols": counts[:, list(SYMBOLS)].sum(1),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "classes": classes / np.maximum(classes.sum(1, keepdims=True), 1),
        "common": common / np.maximum(common.sum(1, keepdims=True), 1),
    }


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 100 * MAX_REPEATED_SHARE * m["n_words"])


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) between rows of two tables of relative frequencies."""
    middle = (p + q) / 2

    def against_middle(x: np.ndarray) -> np.ndarray:
        ratio = np.divide(x, middle, out=np.ones_like(middle), where=(middle > 0) & (x > 0))
        return (x * np.log2(ratio)).sum(-1)

    return np.sqrt(np.clip((against_middle(p) + against_middle(q)) / 2, 0, 1))


def _reference_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task and language: documents that pass the base rules, and the sums of their histograms by bin."""
    sums: dict[str, np.ndarray] = {}
    for batch in bytetext.slices(batches):
        m = measure(batch.column("text"))
        rows = np.hstack([np.ones((batch.num_rows, 1)), m["classes"], m["common"]])
        sound = ~base_failed(m)
        for language in batch.column("language").unique().to_pylist():
            own = np.array(batch.column("language").to_pylist(), object) == language
            sums[language] = sums.get(language, 0) + rows[own & sound].sum(0)
    for language, row in sums.items():
        yield pa.record_batch([pa.array([language] * len(row)), pa.array(np.arange(len(row), dtype=np.int32)),
                               pa.array(row)], ["language", "bin", "total"])


def language_references(docs: DataFrame, rule: DivergenceRule = DivergenceRule()) -> np.ndarray:
    """One row per language with enough documents: its average histograms over all that pass the base rules.

    Documents of the other languages are compared with these references too. Languages are the first two or three letters of ``lang`` in lower case; anything else
    (null too) shares one reference. So there are at most some 18,000, however large the corpus is.
    """
    language = F.coalesce(F.regexp_extract(F.lower("lang"), "^([a-z]{2,3})(?![a-z])", 1), F.lit(""))
    parts = docs.select(language.alias("language"), "text").mapInArrow(_reference_parts, "language string, bin int, total double")
    rows = (parts.groupBy("language", "bin").agg(F.sum("total").alias("total"))
            .groupBy("language").agg(F.map_from_entries(F.collect_list(F.struct("bin", "total"))).alias("bins"))
            .orderBy("language").collect())
    table = np.array([[r.bins[k] for k in range(1 + N_CLASSES + N_WORDS)] for r in rows]).reshape(-1, 1 + N_CLASSES + N_WORDS)
    table = table[table[:, 0] >= max(rule.min_documents, rule.min_share * table[:, 0].sum(), 1)]
    return table[:, 1:] / table[:, :1]


def judge(texts: pa.Array, references: np.ndarray, rule: DivergenceRule) -> dict[str, np.ndarray]:
    """Base counts, distances from the nearest reference and the verdict of each text.

    Without any reference (no language has enough documents) the distances are 0.
    """
    m = measure(texts)
    n = len(m["n_words"])
    m["class_distance"], m["word_distance"] = np.full(n, float(bool(len(references)))), np.full(n, float(bool(len(references))))
    for reference in references:
        for name, own, bins in (("class_distance", m["classes"], reference[:N_CLASSES]), ("word_distance", m["common"], reference[N_CLASSES:])):
            m[name] = np.minimum(m[name], js_distance(own, bins))
    m["base_failed"] = base_failed(m)
    far = (m["class_distance"] > rule.max_class_distance) & (m["n_words"] >= rule.min_words_for_classes)
    far |= (m["word_distance"] > rule.max_word_distance) & (m["n_words"] >= rule.min_words_for_words)
    m["kept"] = ~m["base_failed"] & ~far
    return m


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_VERDICT = ("base_failed", "kept", "class_distance", "word_distance")


def score(docs: DataFrame, rule: DivergenceRule = DivergenceRule()) -> DataFrame:
    """Per document: doc_id, the base counts, base_failed, kept and the two distances.

    A null or empty text has no words and so fails. Repeated rows are judged one by one.
    """
    references = language_references(docs, rule)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches):
            m = judge(batch.column("text"), references, rule)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(m[k]) for k in _COUNTS + _VERDICT)],
                                  ["doc_id", *_COUNTS, *_VERDICT])

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, " + ", ".join(f"{k} long" for k in _COUNTS) + ", base_failed boolean, kept boolean, class_distance double, word_distance double"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_good(docs: DataFrame, rule: DivergenceRule = DivergenceRule()) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass every rule."""
    references = language_references(docs, rule)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches):
            yield batch.filter(pa.array(judge(batch.column(at), references, rule)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and quality verdict of every document."""
    return score(spark.read.parquet(f"{data_dir}/documents.parquet"))
