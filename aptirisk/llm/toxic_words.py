"""The vocabulary of toxic documents, as text, for people to review.

Toxicity scores weigh word stems that occur far more often in documents labelled toxic. This
report applies the same rule to all labelled documents and spells the stems out, with the
number of documents of either label that contain them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.toxicity import MIN_DOCUMENTS, MIN_LOG_ODDS, STEM_CHARACTERS
from aptirisk.llm.workspace import stored

#: A word that stands in no clean document, but in so many toxic ones, is listed whatever its odds.
TELLING_DOCUMENTS, TELLING_SHARE = 10, 0.1
_WORD = regex.compile(r"[\p{L}\p{M}]+")


def _word_sets(labelled: DataFrame) -> DataFrame:
    """toxic and the different words of each document: letters and combining marks, in lower case and composed form."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches):
            words = [sorted(set(_WORD.findall(unicodedata.normalize("NFC", text.lower())))) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["toxic", "words"])

    return labelled.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(run, "toxic int, words array<string>")


def _counts(sets: DataFrame, parts: Column) -> DataFrame:
    """Per stem in ``parts`` (an array for each document): toxic and clean documents that have it."""
    return sets.select("toxic", F.explode(F.array_distinct(parts)).alias("stem")).groupBy("stem").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic_docs"), F.count_if(F.col("toxic") == 0).alias("clean_docs"))


def stems_of_toxic_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """stem, toxic_docs and clean_docs of every stem that speaks for toxicity; a word counts if it begins with the stem.

    Stems have five characters (shorter words are their own). Where those also begin ordinary words, a word
    that only toxic documents have is listed whole. Documents without a text or a label of 0 or 1 are left out; equal
    texts count each, and so do repeated rows. Without toxic documents the list is empty.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sets = stored(_word_sets(docs.where("text is not null").select("doc_id", "text").join(known, "doc_id")), "labelled-words")
    toxic, clean = (F.lit(x or 0) for x in sets.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first())
    odds = F.log((F.col("toxic_docs") + 0.5) / (toxic + 1)) - F.log((F.col("clean_docs") + 0.5) / (clean + 1))
    telling = (F.col("clean_docs") == 0) & (F.col("toxic_docs") >= F.greatest(F.lit(TELLING_DOCUMENTS), TELLING_SHARE * toxic))
    speaks = telling | (F.col("toxic_docs") >= MIN_DOCUMENTS) & (odds >= MIN_LOG_ODDS)

    head = F.transform("words", lambda w: F.substring(w, 1, STEM_CHARACTERS))
    stems = stored(_counts(sets, head).where(speaks).select("stem"), "toxic-stems")
    words = _counts(sets, F.col("words")).where(speaks & (F.col("clean_docs") == 0)).select("stem", F.substring("stem", 1, STEM_CHARACTERS).alias("head"))
    chosen = stored(stems.union(words.join(stems.withColumnRenamed("stem", "head"), "head", "left_anti").select("stem")), "toxic-stems")

    # Counted again by what words begin with, as a short stem also begins longer words.
    lengths = [r[0] for r in chosen.select(F.char_length("stem")).distinct().collect()] or [1]
    beginnings = F.flatten(F.transform("words", lambda w: F.array(*[F.substring(w, 1, n) for n in sorted(lengths)])))
    counts = _counts(sets, beginnings).join(chosen, "stem", "left_semi")
    return counts.where(F.col("toxic_docs") * clean > F.col("clean_docs") * toxic)


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word stems by which toxic documents are recognised, with their documents by label."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return stems_of_toxic_words(docs, labels)
