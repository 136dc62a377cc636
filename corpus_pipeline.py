"""A training corpus from raw documents: five stages, each written to Parquet and read again by the next.

1. quality rules: documents that fail the base rules or whose characters or words are
   distributed unlike any language of the corpus go;
2. near copies: one document of each group stays;
3. repeated passages: sentences that an earlier document holds too are cut;
4. benchmark passages: they are cut, documents that mostly consist of them go;
5. packing: what is left becomes training sequences of token ids.

Each stage works on everything its predecessor kept, and all but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import decontaminate, packing, quality_rules, simhash, substrings
from aptirisk.llm.tokens import read_vocabulary
from aptirisk.llm.workspace import only_last_kept, stored

SHINGLE_WORDS, MAX_BITS = 3, 2


def _recount(docs: DataFrame) -> DataFrame:
    """Bring the length column, where there is one, in line with a text that was cut."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.one_of_each(docs, SHINGLE_WORDS, MAX_BITS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which nothing is left go."""
    return _recount(substrings.remove_repeats(docs)).where("text <> ''")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _recount(decontaminate.remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, sequence and offset."""
    return packing.pack(docs, read_vocabulary())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces.

    Each stage's result and what it stored on the way are deleted once the next one's is written. Nulls,
    empty texts, repeated rows, rows without doc_id and columns with any names pass through all stages as the
    operators' docstrings say; an empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with only_last_kept(spark):
        for name, stage in STAGES:
            with only_last_kept(spark):
                docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
