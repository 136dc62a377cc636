"""The weakly taught quality scorer: accuracies it recovers, and documents it tells apart."""

from __future__ import annotations

import numpy as np

from aptirisk.llm import weak_labels


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(0)
    truth = rng.random(60_000) < 0.7
    right = np.array([0.95, 0.9, 0.8, 0.7, 0.85])
    votes = np.where(rng.random((len(truth), 5)) < right, truth[:, None], ~truth[:, None]) + 1
    votes[rng.random(votes.shape) < 0.3] = weak_labels.NONE
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    posterior, accuracy = weak_labels.good_share(patterns, counts.astype(float))
    assert np.abs(accuracy - right).max() < 0.02
    found = {tuple(p): x for p, x in zip(patterns.tolist(), posterior)}
    assert np.mean([(found[tuple(v)] > 0.5) == t for v, t in zip(votes.tolist(), truth)]) > 0.93


def test_good_documents_are_kept(spark):
    rng = np.random.default_rng(1)
    common = "the of and to in a is that for it as was with be by on not he at are this have from".split()

    def prose(n: int) -> str:
        return " ".join(rng.choice(common) if rng.random() < 0.5 else f"{rng.choice(list('bcdf'))}{rng.choice(list('aeiou'))}{rng.choice(['ting', 'ler', 'mo'])}" for _ in range(n)) + "."

    good = [(k, prose(150)) for k in range(150)]
    # Four heuristics of seven vote against these: repeats, symbols, no common words, punctuation.
    bad = [(1000 + k, f"zork{k % 7}### blip$$$ " * 40) for k in range(50)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in good + bad] + [(5000, None, 0), (5001, "", 0), (None, "x", 0)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in weak_labels.score(docs).collect()}
    assert len(got) == 203 and got[5000].score == got[5001].score
    assert all(got[i].kept for i, _ in good) and np.mean([not got[i].kept for i, _ in bad]) > 0.95
    assert weak_labels.score(docs.limit(0)).count() == 0
