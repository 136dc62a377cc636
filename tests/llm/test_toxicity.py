"""Toxicity scores: held-out accuracy on made-up insults, and odd rows. All texts here are invented for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aptirisk.llm import toxicity

INSULTS = ["blorgface", "snivelwit", "grubnose", "dullardling"]
LEXICON = (np.zeros(0, np.uint64), np.zeros(0))


def texts(n: int) -> list[tuple[int, str, int]]:
    rng = np.random.default_rng(1)
    rows = []
    for k in range(n):
        words = [f"{rng.choice(list('abcdefgh'))}{x}ing" for x in rng.integers(0, 300, rng.integers(20, 200))]
        toxic = int(k % 4 == 0)
        for _ in range(toxic * rng.integers(1, 4)):
            words.insert(int(rng.integers(0, len(words))), "you " + rng.choice(INSULTS) + rng.choice(["s", "", "ish"]))
        rows.append((k, " ".join(words), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = texts(1500)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, None, "x"), (5001, "", "x"), (None, "no id", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, None), (7, 0)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.fit(docs, labels).score(docs).collect()}
    assert len(got) == len(rows) + 3 and all(0 <= s <= 1 for s in got.values())
    held = {r.doc_id for r in docs.where(toxicity.fold() == 0).collect()}
    right = [(got[i] >= 0.5) == bool(y) for i, _, y in rows if i in held]
    assert len(right) > 200 and np.mean(right) > 0.97
    assert got[5000] == got[5001] < 0.5


def test_without_labels_or_with_one_class(spark):
    docs = spark.createDataFrame([(k, "some text") for k in range(40)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in toxicity.fit(docs, none).score(docs).collect()} == {0.0}
    ones = spark.createDataFrame([(k, 1) for k in range(40)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.fit(docs, ones).score(docs).collect()} == {1.0}
    assert toxicity.fit(docs.limit(0), ones).score(docs.limit(0)).count() == 0


def test_features_of_single_texts():
    table = {t: dict(zip(toxicity.FEATURES, row)) for t, row in zip(["", "YOU there! é", "b1ock he*lo 42 a1"], toxicity.features(pa.array(["", "YOU there! é", "b1ock he*lo 42 a1"]), LEXICON))}
    assert set(table[""].values()) == {0.0}
    assert table["YOU there! é"]["second_person_density"] == 1 / 3 and table["YOU there! é"]["shouted_words"] == 1 / 3
    assert table["b1ock he*lo 42 a1"]["obfuscated_words"] == 0.5
