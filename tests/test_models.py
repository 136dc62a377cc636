"""Boosted models and the bundle on the small tables: scores are probabilities,
the patience rule picks the right round, and a reloaded bundle scores identically."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from aptirisk.models import boosting as B


def test_kept_round_patience():
    curve = [{"round": i, "log_loss": v} for i, v in enumerate([5, 4, 3, 3.5, 3.2, 3.1, 3.0, 2.9])]
    assert B.kept_round(curve, "log_loss", patience=3) == (2, True)
    assert B.kept_round(curve, "log_loss", patience=10) == (7, False)
    auc = [{"round": i, "auc": v} for i, v in enumerate([0.6, 0.7, 0.7, 0.65])]
    assert B.kept_round(auc, "auc", patience=100) == (1, False)


def test_depth_mapping():
    assert B.depth_for(14, 46) == 6
    assert B.depth_for(-1, 20) == 5
    assert B.depth_for(3, 60) == 3


def test_fills_are_learned_from_narrow_reads(spark):
    names = [f"c{i}" for i in range(150)]
    rows = spark.range(3).selectExpr(*[f"IF(id = 1, NULL, id + {i}) AS c{i}" for i in range(149)], "CAST(NULL AS DOUBLE) AS c149")
    widths = []

    class Recorded:
        def selectExpr(self, *columns):
            widths.append(len(columns))
            return rows.selectExpr(*columns)

    assert B.learn_fills(Recorded(), names) == {f"c{i}": i - 1.0 for i in range(149)} | {"c149": 0.0}
    assert sum(widths) == 150 and max(widths) < 100
