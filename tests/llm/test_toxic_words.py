"""The list of toxic stems against direct counts. All words are made up."""

from __future__ import annotations

import os
import unicodedata

import numpy as np
import regex

from aptirisk.llm import toxic_words


def words(text: str) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{M}]+", unicodedata.normalize("NFC", text.lower())))


def check(got: list, docs: list[tuple[str, int]]) -> None:
    """Counts are right, stems lean to toxic documents, and no telling word is missing."""
    sets = [(words(text), toxic) for text, toxic in docs]
    n = [sum(t == k for _, t in sets) for k in (0, 1)]
    stems = [r.stem for r in got]
    assert len(stems) == len(set(stems))
    for r in got:
        have = [sum(t == k and any(w.startswith(r.stem) for w in own) for own, t in sets) for k in (0, 1)]
        assert (r.clean_docs, r.toxic_docs) == tuple(have) and have[1] / n[1] > have[0] / max(n[0], 1)
    clean = set().union(*(own for own, t in sets if not t))
    for w in set().union(*(own for own, t in sets if t)) - clean:
        held = sum(w in own for own, t in sets if t)
        assert held < 10 or held < n[1] / 10 or any(w.startswith(s) for s in stems), w


def test_made_up_words(spark):
    rng = np.random.default_rng(1)
    common = [f"wort{chr(97 + k)}" for k in range(26)]
    docs = [(" ".join(rng.choice(common, 30)), 0) for _ in range(150)]
    docs += [(" ".join([*rng.choice(common, 30), rng.choice(["GRUMPFling", "grumpfed", "Zébb", "Zébb"]), "wortazo" if k % 2 else "ok"]), 1) for k in range(40)]
    rows = [(k, t, x) for k, (t, x) in enumerate(docs)]
    table = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(900, None), (901, "grumpf"), (None, "x"), (902, "")], "doc_id long, text string").selectExpr("*", "1 as toxic", "1 as stem")
    labels = spark.createDataFrame([(k, x) for k, _, x in rows] + [(900, 1), (901, None), (902, 0)], "doc_id long, toxic int")
    got = toxic_words.stems_of_toxic_words(table, labels).collect()
    check(got, docs + [("", 0)])
    assert {"grump", "zébb", "wortazo"} <= {r.stem for r in got}
    assert toxic_words.stems_of_toxic_words(table, labels.limit(0)).count() == 0


def test_given_documents(spark, small_dir):
    path = os.path.join(os.path.dirname(small_dir), "sf0.01")
    docs = spark.read.parquet(f"{path}/documents.parquet").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id").where("text is not null and toxic in (0, 1)")
    got = toxic_words.toxicity_lexicon(spark, path).collect()
    assert got
    check(got, [(r.text, r.toxic) for r in docs.collect()])
