"""Distributed evaluation metrics with optional grouping columns.

One call scores many models, test types, boosting rounds or blend candidates:
every metric is grouped by ``groups``. Inputs are a long table of
``(groups..., p, y)`` rows with ``p`` in [0, 1] and ``y`` in {0, 1}.

The exact AUC needs, for every distinct score, the number of negatives below
it: a running sum in score order. That running sum never passes through one
partition. Distinct scores are cut into quantile buckets (approximate
quantiles, a bounded table per group); each bucket gets its offset from a small
bucket table, and the running sum inside a bucket is a window over that bucket
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import spec

COMPOSITE_WEIGHTS = (0.5, 0.25, 0.25)  # (1 - AUC), Brier, ECE
ECE_DENOM_EPS = 1e-8
LOG_LOSS_EPS = 1e-15


def _groups(df: DataFrame, groups) -> tuple[DataFrame, list[str], bool]:
    g = list(groups)
    if g:
        return df, g, False
    return df.withColumn("__all", F.lit(0)), ["__all"], True


def roc_auc(df: DataFrame, groups=(), score: str = "p", label: str = "y", n_buckets: int = 256) -> DataFrame:
    """Exact ROC AUC per group, ties counting half. Columns: groups, n, positives, auc.

    AUC = sum over distinct scores of pos * (negatives below + neg / 2), over
    positives * negatives; NULL when a class is absent.
    """
    df, g, synthetic = _groups(df, groups)
    per_score = df.groupBy(*g, score).agg(
        F.count_if(F.col(label) == 1).alias("__pos"),
        F.count_if(F.col(label) == 0).alias("__neg"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    # One row per group holding n_buckets - 1 bounds: bounded, broadcast.
    bounds = per_score.groupBy(*g).agg(F.percentile_approx(score, probs, 10 * n_buckets).alias("__bounds"))
    d = per_score.join(F.broadcast(bounds), g).select(
        *g, score, "__pos", "__neg",
        F.array_size(F.filter(F.col("__bounds"), lambda b: b < F.col(score))).alias("__bk"))
    # At most n_buckets rows per group: bounded, broadcast.
    btab = d.groupBy(*g, "__bk").agg(F.sum("__neg").alias("__bneg"))
    wb = Window.partitionBy(*g).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    btab = btab.select(*g, "__bk", F.coalesce(F.sum("__bneg").over(wb), F.lit(0)).alias("__boff"))
    wi = Window.partitionBy(*g, "__bk").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = d.withColumn("__cin", F.coalesce(F.sum("__neg").over(wi), F.lit(0)))
    j = within.join(F.broadcast(btab), g + ["__bk"])
    contrib = F.col("__pos").cast("double") * (F.col("__boff") + F.col("__cin") + F.col("__neg") / 2.0)
    res = j.groupBy(*g).agg(F.sum(contrib).alias("__num"), F.sum("__pos").alias("positives"),
                            F.sum("__neg").alias("__negs"))
    out = res.select(
        *g, (F.col("positives") + F.col("__negs")).alias("n"), "positives",
        F.when((F.col("positives") > 0) & (F.col("__negs") > 0),
               F.col("__num") / (F.col("positives").cast("double") * F.col("__negs"))).alias("auc"))
    return out.drop("__all") if synthetic else out


def bin_index(p: str = "p", bins: int = spec.ECE_BINS):
    """Equal-width bin of a probability: closed on the left, p = 1 in the last bin."""
    return F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int")


def reliability(df: DataFrame, groups=(), p: str = "p", y: str = "y", bins: int = spec.ECE_BINS) -> DataFrame:
    """Per group and non-empty bin: n, mean score, positive rate (and sums for reuse)."""
    df, g, synthetic = _groups(df, groups)
    out = df.groupBy(*g, bin_index(p, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_score"),
        F.avg(y).alias("positive_rate"),
        F.sum(F.pow(F.col(p) - F.col(y), 2)).alias("__sq"),
        F.sum(F.col(y)).alias("__pos"))
    return out.drop("__all") if synthetic else out


def calibration_and_brier(df: DataFrame, groups=(), p: str = "p", y: str = "y",
                          bins: int = spec.ECE_BINS) -> DataFrame:
    """Per group: n, positives, Brier score and expected calibration error (one pass)."""
    df, g, synthetic = _groups(df, groups)
    rel = reliability(df, g, p, y, bins)
    wg = Window.partitionBy(*g)
    n = F.sum("n").over(wg)
    rel = rel.select(*g, "n", "__sq", "__pos",
                     (F.col("n") / (n + F.lit(ECE_DENOM_EPS)) * F.abs(F.col("mean_score") - F.col("positive_rate")))
                     .alias("__gap"))
    out = rel.groupBy(*g).agg(
        F.sum("n").alias("n"), F.sum("__pos").cast("long").alias("positives"),
        (F.sum("__sq") / F.sum("n")).alias("brier"), F.sum("__gap").alias("ece"))
    return out.drop("__all") if synthetic else out


def composite(auc, brier, ece):
    a, b, c = COMPOSITE_WEIGHTS
    return a * (F.lit(1.0) - auc) + b * brier + c * ece


def evaluate(df: DataFrame, groups=(), p: str = "p", y: str = "y") -> DataFrame:
    """Per group: n, positives, auc, brier, ece and the composite score (lower is better)."""
    df, g, synthetic = _groups(df, groups)
    a = roc_auc(df, g, p, y).select(*g, "auc")
    cb = calibration_and_brier(df, g, p, y)
    out = cb.join(a, g).select(*g, "n", "positives", "auc", "brier", "ece",
                               composite(F.col("auc"), F.col("brier"), F.col("ece")).alias("composite"))
    return out.drop("__all") if synthetic else out


def brier_rmse_logloss(df: DataFrame, groups=(), p: str = "p", y: str = "y") -> DataFrame:
    """Per group: n, Brier score, RMSE and binary log loss (p kept off 0 and 1)."""
    df, g, synthetic = _groups(df, groups)
    q = F.when(F.col(p) < LOG_LOSS_EPS, F.lit(LOG_LOSS_EPS)) \
        .when(F.col(p) > 1 - LOG_LOSS_EPS, F.lit(1 - LOG_LOSS_EPS)).otherwise(F.col(p))
    ll = F.col(y) * F.log(q) + (F.lit(1.0) - F.col(y)) * F.log(F.lit(1.0) - q)
    out = df.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col(p) - F.col(y), 2)).alias("brier"),
        (-F.avg(ll)).alias("log_loss"))
    out = out.withColumn("rmse", F.sqrt("brier"))
    return out.drop("__all") if synthetic else out
