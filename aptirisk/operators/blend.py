"""Blending of the three model scores and the search for blend weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions.text import clip_unit


def usable(c) -> Column:
    """True when a score is neither NULL nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def weighted_blend(weights: dict[str, float], clip_inputs: tuple[str, ...] = ("gbm_regressor",)) -> Column:
    """Clip to [0, 1] of the weighted sum; NULL if any input is NULL or NaN.

    Weights are used as given (the shipped set sums to 1.0001 and is not
    renormalised). Inputs named in ``clip_inputs`` are clipped first.
    """
    terms = []
    ok = F.lit(True)
    for name, w in weights.items():
        c = clip_unit(name) if name in clip_inputs else F.col(name)
        terms.append(F.lit(float(w)) * c)
        ok = ok & usable(name)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.when(ok, clip_unit(total))


def mean_blend(names=spec.MODEL_COLUMNS, clip_inputs: tuple[str, ...] = ("gbm_regressor",)) -> Column:
    """Equal-weight mean of the scores; NULL if any is NULL or NaN."""
    ok = F.lit(True)
    total = F.lit(0.0)
    for name in names:
        total = total + (clip_unit(name) if name in clip_inputs else F.col(name))
        ok = ok & usable(name)
    return F.when(ok, total / float(len(names)))


def random_weight_candidates(n: int = 70, seed: int = 42, names=spec.MODEL_COLUMNS) -> list[dict]:
    """``n`` candidate weight sets, equal thirds first, then seeded uniform draws.

    Each draw of raw weights in [0, 1] is divided by its sum (thirds if it is 0).
    """
    rng = np.random.default_rng(seed)
    k = len(names)
    out = [{"candidate": 0, **{m: 1.0 / k for m in names}}]
    for i in range(1, n):
        raw = rng.uniform(0.0, 1.0, size=k)
        s = raw.sum()
        w = raw / s if s > 0 else np.full(k, 1.0 / k)
        out.append({"candidate": i, **{m: float(x) for m, x in zip(names, w)}})
    return out


def expand_candidates(df: DataFrame, candidates: list[dict], names=spec.MODEL_COLUMNS,
                      key: str = "candidate") -> DataFrame:
    """One row per input row and candidate, with the candidate's blended score ``p``.

    The candidate set is a fixed literal array expanded inside each task, so
    the work is the candidate count times the rows, with no join or shuffle.
    """
    key_type = "string" if isinstance(candidates[0][key], str) else "int"
    arr = F.array(*[F.struct(F.lit(c[key]).cast(key_type).alias(key),
                             *[F.lit(float(c[m])).alias(f"__w_{m}") for m in names]) for c in candidates])
    ex = df.select("*", F.explode(arr).alias("__cand"))
    total = None
    for m in names:
        t = F.col("__cand")[f"__w_{m}"] * F.col(m)
        total = t if total is None else total + t
    return ex.select(*df.columns, F.col("__cand")[key].alias(key), clip_unit(total).alias("p"))
