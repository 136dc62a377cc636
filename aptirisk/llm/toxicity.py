"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned: word stems that occur far more often in documents labelled toxic.
Features are densities of such stems (also near second-person words), capitals,
punctuation and obfuscated spellings. The labelled rows are dealt by doc_id into three
parts, for the lexicon, the trees and the calibration, so none is judged on rows it has
seen; rows held out for evaluation are in no part. Fitting uses at most about
``MAX_LABELLED`` labelled rows; scoring reads every document whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.workspace import stored

MAX_LABELLED = 60_000  # labelled rows used for fitting, about
LEXICON_SIZE = 3_000  # stems kept, at most
STEM_CHARACTERS = 5
MIN_DOCUMENTS, MIN_LOG_ODDS = 4, 2.0  # for a stem to enter the lexicon
NEARBY_WORDS = 5
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros"
FEATURES = ["hit_density", "hit_count", "hit_weight", "strongest_hit", "hits_near_second_person", "second_person_density",
            "capitals", "shouted_words", "exclamations", "punctuation", "obfuscated_words", "words"]

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_CAPITALS = np.zeros(256, bool)
_CAPITALS[0x41:0x5B] = True
_DISGUISES = np.zeros(256, bool)  # digits and signs that stand for letters
_DISGUISES[list(b"0123456789*@$#!|")] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(b"!?")] = True
_PUNCTUATION = ~bytetext.WORD_BYTES & ~bytetext.WHITESPACE


def _inside(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flagged bytes each span has."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[ends] - total[starts]


def stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the first ``STEM_CHARACTERS`` characters of each word, in lower case."""
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    after = np.append(heads, np.full(STEM_CHARACTERS, len(data)))[np.searchsorted(heads, starts) + STEM_CHARACTERS]
    return bytetext.span_hashes(data, starts, np.minimum(ends, after), bytetext.LOWER_VALUES)


def features(texts: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for a text without words. ``lexicon``: ascending stem hashes and weights."""
    data, offsets = bytetext.buffer_of(texts)
    starts, ends, first = bytetext.spans(data, offsets, bytetext.WORD_BYTES)
    known, weights = lexicon
    words = stems(data, starts, ends)
    weight = np.zeros(len(words))
    if len(known):
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        weight = np.where(known[at] == words, weights[at], 0.0)
    hit = weight > 0

    people, at = bytetext.buffer_of(pa.array(SECOND_PERSON.split()))
    addressed = np.isin(bytetext.span_hashes(data, starts, ends, bytetext.LOWER_VALUES), bytetext.span_hashes(people, at[:-1], at[1:], bytetext.LOWER_VALUES))
    place, document = np.flatnonzero(addressed), np.repeat(np.arange(len(texts)), np.diff(first))
    low, high = np.maximum(place - NEARBY_WORDS, first[document[place]]), np.minimum(place + NEARBY_WORDS + 1, first[document[place] + 1])
    near = bytetext.covered(np.sort(low), np.sort(high), len(words))

    capitals = _CAPITALS[data]
    loose_starts, loose_ends, loose_first = bytetext.spans(data, offsets, bytetext.NOT_WHITESPACE)
    # A disguise counts between the first and the last character of a word that has letters too.
    disguised = (_inside(_DISGUISES[data], np.minimum(loose_starts + 1, loose_ends - 1), loose_ends - 1) > 0) & (_inside(_LETTERS[data], loose_starts, loose_ends) > 1)
    strongest = np.zeros(len(texts))
    np.maximum.at(strongest, document[hit], weight[hit])

    n = np.maximum(np.diff(first), 1)
    letters = np.maximum(bytetext.per_document(_LETTERS[data], offsets), 1)
    size = np.maximum(np.diff(offsets), 1)
    hits = bytetext.per_document(hit, first)
    shouted = (_inside(capitals, starts, ends) == ends - starts) & (ends - starts > 2)
    return np.column_stack([
        hits / n, np.log1p(hits), np.diff(np.concatenate([[0], np.cumsum(weight)])[first]), strongest, bytetext.per_document(hit & near, first),
        bytetext.per_document(addressed, first) / n, bytetext.per_document(capitals, offsets) / letters, bytetext.per_document(shouted, first) / n,
        bytetext.per_document(_MARKS[data], offsets) / size, bytetext.per_document(_PUNCTUATION[data], offsets) / size,
        bytetext.per_document(disguised, loose_first) / np.maximum(np.diff(loose_first), 1), np.log1p(np.diff(first))]).astype(float)


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stem of a batch: toxic and other documents that have it."""
    for batch in bytetext.slices(batches):
        data, offsets = bytetext.buffer_of(batch.column("text"))
        starts, ends, first = bytetext.spans(data, offsets, bytetext.WORD_BYTES)
        toxic = np.repeat(batch.column("toxic").to_numpy(), np.diff(first))
        document = np.repeat(np.arange(batch.num_rows), np.diff(first))
        own = np.unique(np.column_stack([stems(data, starts, ends).view(np.int64), document, toxic]), axis=0)
        keys, where = np.unique(own[:, 0], return_inverse=True)
        yield pa.record_batch([pa.array(keys), pa.array(np.bincount(where, own[:, 2], len(keys)).astype(np.int64)), pa.array(np.bincount(where, minlength=len(keys)))],
                              ["stem", "toxic", "n"])


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Stems whose log-odds of standing in a toxic document are high, with those log-odds."""
    totals = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"), F.count("*").alias("n")).first()
    counts = labelled.select("text", F.col("toxic").cast("long").alias("toxic")).mapInArrow(_stem_counts, "stem long, toxic long, n long")
    toxic, others = F.sum("toxic"), F.sum("n") - F.sum("toxic")
    odds = F.log((toxic + 0.5) / (totals.toxic + 1)) - F.log((others + 0.5) / (totals.n - totals.toxic + 1))
    rows = (counts.groupBy("stem").agg(odds.alias("weight"), toxic.alias("documents"))
            .where((F.col("documents") >= MIN_DOCUMENTS) & (F.col("weight") >= MIN_LOG_ODDS))
            .orderBy(F.desc(F.col("weight") * F.log1p("documents")), "stem").limit(LEXICON_SIZE).collect())
    keys, weights = np.array([r.stem for r in rows], np.int64).view(np.uint64), np.array([r.weight for r in rows])
    order = np.argsort(keys)
    return keys[order], weights[order]


def with_features(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the features of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches):
            table = features(batch.column("text"), lexicon)
            yield pa.record_batch([*(batch.column(c) for c in keep), *(pa.array(x) for x in table.T)], [*keep, *FEATURES])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in keep), *(f"{f} double" for f in FEATURES)])
    return docs.select(*keep, "text").mapInArrow(run, schema)


def fold(doc_id: str = "doc_id") -> Column:
    """0 to 4, by the id alone; 0 is held out for evaluation."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(0))


class ToxicityModel:
    def __init__(self, lexicon: tuple[np.ndarray, np.ndarray], trees: PipelineModel | None, calibration: IsotonicRegressionModel | None, base_rate: float) -> None:
        self.lexicon, self.trees, self.calibration, self.base_rate = lexicon, trees, calibration, base_rate

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) of every row; empty and null texts get a score as well."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.base_rate).alias("score"))
        raw = _margin(self.trees.transform(with_features(docs, self.lexicon, ["doc_id"])))
        return self.calibration.transform(raw).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def _margin(scored: DataFrame) -> DataFrame:
    return scored.withColumn("margin", vector_to_array("probability")[1])


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the labelled documents that are not held out.

    ``labels`` has doc_id and toxic (0 or 1); null labels are left out, and of an id labelled
    twice the larger label counts. With one class only, every text gets that class's rate.
    """
    known = labels.where(F.col("toxic").isNotNull() & (fold() != 0)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    every = max(1, -(-known.count() // max_labelled))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    # About ``max_labelled`` ids at most, so they go to every task and no text is shuffled.
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").withColumn("part", fold()), "toxicity-labelled")
    lexicon = learn_lexicon(labelled.where("part in (1, 2)"))
    table = stored(with_features(labelled.where("part in (3, 4)"), lexicon, ["toxic", "part"]).coalesce(4), "toxicity-features")
    rates = {r.part: r for r in table.groupBy("part").agg(F.avg("toxic").alias("rate"), F.count("*").alias("n")).collect()}
    if len(rates) < 2 or not 0 < rates[3].rate < 1:
        rows = sum(r.n for r in rates.values())
        return ToxicityModel(lexicon, None, None, sum(r.rate * r.n for r in rates.values()) / rows if rows else 0.0)
    trees = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             GBTClassifier(labelCol="toxic", maxDepth=4, maxIter=20, stepSize=0.3, minInstancesPerNode=5, seed=7)])
    model = trees.fit(table.where("part = 3"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score")
    return ToxicityModel(lexicon, model, calibration.fit(_margin(model.transform(table.where("part = 4")))), rates[3].rate)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from the learning."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = fit(docs, labels).score(docs)
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
