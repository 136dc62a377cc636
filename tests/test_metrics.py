"""Grouped metrics, calibration and blends against hand-worked values and brute force."""

from __future__ import annotations

import random

import pytest

from aptirisk.operators import metrics as M
from aptirisk.operators.blend import random_weight_candidates, weighted_blend
from aptirisk import spec


def test_worked_example(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.5, 0.0), (0.5, 1.0), (0.9, 1.0)], "p double, y double")
    r = M.evaluate(df).first()
    assert r.auc == pytest.approx(0.875)
    assert r.brier == pytest.approx(0.13)
    assert r.ece == pytest.approx(0.05, abs=1e-9)
    assert r.composite == pytest.approx(0.1075, abs=1e-9)


def _brute_auc(ps, ys):
    pos = [p for p, y in zip(ps, ys) if y == 1]
    neg = [p for p, y in zip(ps, ys) if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_grouped_auc_matches_pair_count(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(5):
        for _ in range(300):
            y = 1.0 if rnd.random() < 0.2 else 0.0
            p = round(min(1.0, max(0.0, rnd.gauss(0.3 + 0.2 * y, 0.2))), 2)  # many ties
            rows.append((g, p, y))
    rows.append((5, 0.5, 1.0))  # one class only
    df = spark.createDataFrame(rows, "g int, p double, y double")
    got = {r.g: r.auc for r in M.roc_auc(df, ["g"], n_buckets=8).collect()}
    for g in range(6):
        ps = [r[1] for r in rows if r[0] == g]
        ys = [r[2] for r in rows if r[0] == g]
        want = _brute_auc(ps, ys)
        assert (got[g] is None) if want is None else got[g] == pytest.approx(want, abs=1e-12)


def test_shipped_blend_examples(spark):
    df = spark.createDataFrame([(0.5, 0.5, 0.5), (1.0, 1.0, 1.0), (None, 0.5, 0.5), (float("nan"), 0.5, 0.5)],
                               "gbm_classifier double, gbm_regressor double, coarse_classifier double")
    got = [r[0] for r in df.select(weighted_blend(spec.SHIPPED_WEIGHTS)).collect()]
    assert got[0] == pytest.approx(0.50005) and got[1] == 1.0 and got[2] is None and got[3] is None


def test_candidates_are_normalised():
    cands = random_weight_candidates(70, 42)
    assert len(cands) == 70
    assert all(abs(c[spec.MODEL_COLUMNS[0]] - 1 / 3) < 1e-12 for c in cands[:1])
    for c in cands:
        assert sum(c[m] for m in spec.MODEL_COLUMNS) == pytest.approx(1.0)
        assert all(c[m] >= 0 for m in spec.MODEL_COLUMNS)
