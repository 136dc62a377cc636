"""Stupid-backoff scores against a direct calculation."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aptirisk.llm import lm_scores


def plain(rows: list[tuple], order: int) -> dict:
    texts = [["<edge>", *re.findall(r"[a-z0-9é]+", (t or "").lower()), "<edge>"] for _, t in rows]
    counts, holders = Counter(), defaultdict(set)
    for (i, _), own in zip(rows, texts):
        for n in range(1, order + 1):
            for end in range(max(n, 2), len(own) + 1):
                gram = tuple(own[end - n:end])
                counts[gram] += 1
                holders[gram] |= {i} - {None}
    total = sum(n for gram, n in counts.items() if len(gram) == 1)

    def value(gram: tuple) -> float:
        if len(gram) == 1:
            return math.log(counts[gram] / total)
        return math.log(counts[gram] / counts[gram[:-1]]) if len(holders[gram]) > 1 else math.log(0.4) + value(gram[1:])

    out = defaultdict(lambda: [0, 0.0])
    for (i, _), own in zip(rows, texts):
        for end in range(2, len(own) + 1):
            out[i][0] += 1
            out[i][1] += value(tuple(own[max(end - order, 0):end]))
    return out


def check(got, wanted: dict) -> None:
    got = {r.doc_id: (r.n_tokens, r.log_score) for r in got.collect()}
    assert set(got) == set(wanted)
    for i, (n, value) in wanted.items():
        assert got[i] == (n, pytest.approx(value))


@pytest.mark.parametrize("partitions, order", [(1, 2), (9, 2), (9, 3)])
def test_scores_equal_direct_calculation(spark, monkeypatch, partitions, order):
    monkeypatch.setattr(lm_scores, "RANGE_BYTES", 4000)
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(f"W{x}" for x in rng.zipf(1.4, rng.integers(1, 90)) % 70)) for k in range(40)]
    rows += [(50, None), (51, ""), (52, "!!"), (3, "é same id W1 W2"), (None, "W1"), (None, "W1 W2"), *[(53, rows[0][1])] * 3]
    rows += [(54, "held by one id"), (54, "held by one id"), (55, "nobody else"), (None, "nobody else")]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, value double")
    check(lm_scores.score(docs.repartition(partitions), order), plain(rows, order))
    assert lm_scores.score(docs.limit(0)).count() == 0


def test_every_word_keeps_its_own_count(spark):
    """Made-up words stay rare however many there are, so a text of them is less fluent than a common one."""
    rows = [(k, " ".join(f"x{k}y{j}" for j in range(1100))) for k in range(100)]
    rows += [(200 + k, "the cat sat on the mat and the dog sat on the rug " * 3) for k in range(4)]
    rows += [(300, " ".join(f"x{k}y{7 * k}" for k in range(100)))]
    got = lm_scores.score(spark.createDataFrame(rows, "doc_id long, text string"))
    check(got, plain(rows, 2))
    mean = {r.doc_id: r.mean_log_score for r in got.collect()}
    assert max(mean[k] for k in (*range(100), 300)) < mean[200] - 5
