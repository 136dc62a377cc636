"""Evaluation, calibration and blending jobs over the stored model scores.

The scored rows are the distinct ``model_scores`` rows joined to the labels;
each model column is clipped to [0, 1] and rows where it is NULL or NaN are
skipped for that model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec
from . import sqlparts as S
from ..functions.text import clip_unit, readable_month
from ..operators import metrics as M
from ..operators.blend import (expand_candidates, mean_blend, random_weight_candidates, usable,
                               weighted_blend)
from ..operators.calibration import apply_isotonic, fitted_knots, fit_isotonic
from ..session import reliable_checkpoint, work_path
from ..sources.sinks import write_predictions_csv
from ..sources.tables import read_table, tagged_sittings

MODELS = spec.MODEL_COLUMNS


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model_scores`` with identical repeats removed.

    Rows sharing a test_id are copies, so dropping duplicates by test_id is
    exact; the shuffle it needs is on test_id, the key of the label join next.
    """
    return read_table(spark, data_dir, "model_scores").select("test_id", *MODELS).dropDuplicates(["test_id"])


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct score rows inner-joined to the labels (test_id, test, label, three scores)."""
    labels = read_table(spark, data_dir, "train_labels").select("test_id", "test", "label")
    return distinct_scores(spark, data_dir).join(labels, "test_id")


def long_scores(wide: DataFrame, models=MODELS, keep=("test_id", "test", "label")) -> DataFrame:
    """One row per (row, model) with a usable score: model, p (clipped), y."""
    arr = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("raw")) for m in models])
    ex = wide.select(*keep, F.explode(arr).alias("__s"))
    return ex.filter(usable(F.col("__s.raw"))).select(
        *keep, F.col("__s.model").alias("model"), clip_unit(F.col("__s.raw")).alias("p"),
        F.col("label").cast("double").alias("y"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each stored model on labelled rows (ties count half)."""
    return M.roc_auc(long_scores(labelled_scores(spark, data_dir)), ["model"]).select(
        "model", "n", "positives", "auc")


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of each stored model."""
    return M.brier_rmse_logloss(long_scores(labelled_scores(spark, data_dir)), ["model"]).select(
        "model", "n", "brier")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of each stored model against the label."""
    return M.brier_rmse_logloss(long_scores(labelled_scores(spark, data_dir)), ["model"]).select(
        "model", "n", "rmse")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary cross-entropy of each stored model (p kept within [1e-15, 1 - 1e-15])."""
    return M.brier_rmse_logloss(long_scores(labelled_scores(spark, data_dir)), ["model"]).select(
        "model", "n", "log_loss")


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected calibration error over 15 equal-width bins for each stored model."""
    return M.calibration_and_brier(long_scores(labelled_scores(spark, data_dir)), ["model"]).select(
        "model", "n", "ece")


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.5 (1 - AUC) + 0.25 Brier + 0.25 ECE per stored model; lower is better."""
    return M.evaluate(long_scores(labelled_scores(spark, data_dir)), ["model"]).select(
        "model", "n", "composite")


def _with_blend(wide: DataFrame) -> DataFrame:
    """Long scores plus model 'blend', the mean of the three clipped scores."""
    base = long_scores(wide)
    blend = wide.select("test_id", "test", "label", F.lit("blend").alias("model"),
                        mean_blend(MODELS, clip_inputs=MODELS).alias("p"),
                        F.col("label").cast("double").alias("y")).filter(F.col("p").isNotNull())
    return base.unionByName(blend)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, Brier, ECE and composite for each stored model and their equal-weight blend."""
    return M.evaluate(_with_blend(labelled_scores(spark, data_dir)), ["model"]).select(
        "model", "n", "auc", "brier", "ece", "composite")


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored model and non-empty score bin: rows, mean score, observed positive rate."""
    return M.reliability(long_scores(labelled_scores(spark, data_dir)), ["model"]).select(
        "model", "bin", "n", "mean_score", "positive_rate")


def metrics_by_test_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metrics per stored model, separately for A and B sittings."""
    return M.evaluate(long_scores(labelled_scores(spark, data_dir)), ["model", "test"]).select(
        "model", "test", "n", "auc", "brier", "ece", "composite")


def clip_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score clamped into [0, 1] (NULL and NaN unchanged)."""
    return distinct_scores(spark, data_dir).select("test_id", *[clip_unit(m).alias(m) for m in MODELS])


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score column: rows (repeats included), NULL, NaN and out-of-range counts."""
    ms = read_table(spark, data_dir, "model_scores")
    aggs = []
    for m in MODELS:
        c = F.col(m)
        aggs += [F.count_if(c.isNull()).alias(f"{m}__null"),
                 F.count_if(F.isnan(c)).alias(f"{m}__nan"),
                 F.count_if(~F.isnan(c) & ((c < 0) | (c > 1))).alias(f"{m}__oor")]
    wide = ms.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("model"), F.col("__rows").alias("row_count"),
                              F.col(f"{m}__null").cast("long").alias("null_count"),
                              F.col(f"{m}__nan").cast("long").alias("nan_count"),
                              F.col(f"{m}__oor").cast("long").alias("out_of_range_count")) for m in MODELS])
    return wide.select(F.inline(rows))


def blend_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean of the three stored scores per sitting (regressor clipped first)."""
    return distinct_scores(spark, data_dir).select("test_id", mean_blend(MODELS).alias("blend"))


def blend_weighted(spark: SparkSession, data_dir: str, weights: dict | None = None) -> DataFrame:
    """Shipped-weight sum of the three stored scores (not renormalised), clipped to [0, 1]."""
    weights = weights or spec.SHIPPED_WEIGHTS
    return distinct_scores(spark, data_dir).select("test_id", weighted_blend(weights).alias("blend"))


# ---- calibration -------------------------------------------------------------

def fit_calibrators(scored_long: DataFrame, models=MODELS) -> dict:
    """One isotonic calibrator per model, fitted on that model's (p, y) rows."""
    return {m: fit_isotonic(scored_long.filter(F.col("model") == m)) for m in models}


def isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone calibration map of each stored model: fitted label rate per distinct score."""
    longs = reliable_checkpoint(long_scores(labelled_scores(spark, data_dir)))
    parts = []
    for m, model in fit_calibrators(longs).items():
        knots = fitted_knots(model, longs.filter(F.col("model") == m))
        parts.append(knots.select(F.lit(m).alias("model"), "score", "n", "fitted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def calibrate_wide(wide: DataFrame, calibrators: dict, models=MODELS, suffix: str = "_cal") -> DataFrame:
    """Add ``<model><suffix>``: each clipped usable score mapped through its calibrator."""
    out = wide.select("*", *[F.when(usable(m), clip_unit(m)).alias(f"__c_{m}") for m in models])
    for m in models:
        out = apply_isotonic(calibrators[m], out, f"__c_{m}", f"{m}{suffix}")
    return out.drop(*[f"__c_{m}" for m in models])


def isotonic_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score, labelled or not, mapped through its model's calibrator."""
    longs = reliable_checkpoint(long_scores(labelled_scores(spark, data_dir)))
    cals = fit_calibrators(longs)
    all_long = _long_unlabelled(distinct_scores(spark, data_dir))
    parts = []
    for m in MODELS:
        rows = all_long.filter(F.col("model") == m)
        parts.append(apply_isotonic(cals[m], rows, "score", "calibrated"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_id", "model", "score", "calibrated")


def _long_unlabelled(wide: DataFrame) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("raw")) for m in MODELS])
    ex = wide.select("test_id", F.explode(arr).alias("__s"))
    return ex.filter(usable(F.col("__s.raw"))).select(
        "test_id", F.col("__s.model").alias("model"), clip_unit(F.col("__s.raw")).alias("score"))


def calibrated_blend_table(spark: SparkSession, data_dir: str, weights=None) -> DataFrame:
    """Per score request: calibrated scores blended with the shipped weights, clipped."""
    weights = weights or spec.SHIPPED_WEIGHTS
    longs = reliable_checkpoint(long_scores(labelled_scores(spark, data_dir)))
    cals = fit_calibrators(longs)
    requests = read_table(spark, data_dir, "score_requests").select("test_id")
    wide = requests.join(distinct_scores(spark, data_dir), "test_id", "left")
    cal = calibrate_wide(wide, cals)
    return cal.select("test_id", weighted_blend({f"{m}_cal": w for m, w in weights.items()},
                                                clip_inputs=()).alias("label"))


def calibrated_blend(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Final probability per requested sitting, written as the ``test_id,label`` submission CSV."""
    out = calibrated_blend_table(spark, data_dir)
    path = output_path or work_path(spark, "submissions", "calibrated_blend", key=data_dir)
    write_predictions_csv(out, path)
    return spark.read.csv(path, header=True, schema="test_id string, label double")


def calibrated_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each calibrated stored model and of the mean of the three calibrated scores."""
    wide = reliable_checkpoint(labelled_scores(spark, data_dir))
    longs = long_scores(wide)
    cals = fit_calibrators(longs)
    cal = calibrate_wide(wide, cals).select("test_id", "test", "label",
                                            *[F.col(f"{m}_cal").alias(m) for m in MODELS])
    base = long_scores(cal)
    blend = cal.select("test_id", "test", "label", F.lit("blend").alias("model"),
                       mean_blend(MODELS, clip_inputs=()).alias("p"),
                       F.col("label").cast("double").alias("y")).filter(F.col("p").isNotNull())
    return M.evaluate(base.unionByName(blend), ["model"]).select(
        "model", "n", "auc", "brier", "ece", "composite")


def _final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """test_id, label and the calibrated blend (score) of every labelled sitting with all three scores."""
    # Stored: every fit reads the rows, and the join may pass the labels through the driver each time.
    wide = reliable_checkpoint(labelled_scores(spark, data_dir))
    cal = calibrate_wide(wide, fit_calibrators(long_scores(wide)))
    complete = " AND ".join(f"`{m}_cal` IS NOT NULL" for m in MODELS)
    return cal.where(complete).select("test_id", "label", weighted_blend(
        {f"{m}_cal": w for m, w in spec.SHIPPED_WEIGHTS.items()}, clip_inputs=()).alias("score"))


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test month: mean calibrated blend of the stored scores against the observed positive rate.

    A scored sitting counts once in each month its records name, or under NULL if none is readable.
    """
    months = tagged_sittings(spark, data_dir, columns=lambda lay: [F.col("test_id"), readable_month("test_date").alias("test_month")]).where(
        "test_month IS NOT NULL").select("test_id", "test_month").distinct()
    return _final_scores(spark, data_dir).join(months, "test_id", "left").groupBy("test_month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg(F.col("label").cast("double")).alias("positive_rate"))


def cutoff_table(scored: DataFrame) -> DataFrame:
    """For every cut-off from 0 to 1 in thousandths: rows flagged, those with label 1 among them, and both as shares.

    ``scored`` has score and label. A row is flagged if its score, rounded to 9 decimals, is at least the cut-off.
    """
    highest = F.floor(F.col("score").cast("decimal(12,9)") * 1000).cast("int")  # the last cut-off that flags the row
    counts = scored.groupBy(highest.alias("cutoff_permille")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("hits"))
    all_cutoffs = scored.sparkSession.range(1001).select(F.col("id").cast("int").alias("cutoff_permille")).join(counts, "cutoff_permille", "left")
    # 1,001 rows, however many were scored.
    from_here = Window.orderBy(F.col("cutoff_permille").desc()).rowsBetween(Window.unboundedPreceding, 0)
    table = all_cutoffs.select("cutoff_permille", *[F.coalesce(F.sum(c).over(from_here), F.lit(0)).alias(name) for c, name in (("n", "flagged"), ("hits", "caught"))])
    every = F.max("caught").over(Window.partitionBy())
    return table.select("*", F.when(every > 0, F.col("caught") / every).alias("caught_share"),
                        F.when(F.col("flagged") > 0, F.col("caught") / F.col("flagged")).alias("hit_rate"))


def risk_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sittings each cut-off of the final risk score flags, and what share of later accidents it catches."""
    return cutoff_table(_final_scores(spark, data_dir))


# ---- blend weights -----------------------------------------------------------

def _complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with all three scores usable, each clipped to [0, 1]."""
    wide = labelled_scores(spark, data_dir)
    ok = usable(MODELS[0]) & usable(MODELS[1]) & usable(MODELS[2])
    return wide.filter(ok).select("test_id", "test", F.col("label").cast("double").alias("y"),
                                  *[clip_unit(m).alias(m) for m in MODELS])


NAMED_CANDIDATES = [
    {"candidate": "equal", **{m: 1.0 / 3 for m in MODELS}},
    {"candidate": "shipped", **spec.SHIPPED_WEIGHTS},
    {"candidate": "notebook", **spec.NOTEBOOK_WEIGHTS},
]


def blend_candidates_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite score of the equal, shipped and notebook blend weight sets on labelled rows."""
    rows = expand_candidates(_complete_rows(spark, data_dir), NAMED_CANDIDATES)
    return M.evaluate(rows, ["candidate"]).select("candidate", "n", "auc", "brier", "ece", "composite")


FINE_BINS = 100  # score intervals in each calibration bin that bound a candidate's AUC


def composite_bounds(rows: DataFrame, candidates: list[dict]) -> list[tuple[int, float, float]]:
    """Least and greatest composite that each candidate can have, from counts of its scores by interval.

    Brier score and calibration error are exact. The AUC is known but for pairs within an interval.
    Candidates and intervals are few, so tasks send a bounded table, and no copy of the rows is kept.
    """
    p, y = F.col("p"), F.col("y")
    counts = expand_candidates(rows, candidates).groupBy(
        "candidate", M.bin_index().alias("bin"), F.floor(p * spec.ECE_BINS * FINE_BINS).alias("fine")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"), F.sum(p).alias("p"), F.sum(F.pow(p - y, 2)).alias("sq")).toPandas()
    out = []
    for candidate, own in counts.sort_values(["bin", "fine"]).groupby("candidate"):
        n, pairs = own["pos"].sum() + own["neg"].sum(), own["pos"].sum() * own["neg"].sum()
        below = own["neg"].cumsum() - own["neg"]
        bins = own.groupby("bin")[["pos", "neg", "p"]].sum()
        rest = 0.25 * own["sq"].sum() / n + 0.25 * (bins["p"] - bins["pos"]).abs().sum() / (n + M.ECE_DENOM_EPS)
        worst, best = ((own["pos"] * x).sum() / pairs if pairs else float("nan") for x in (below, below + own["neg"]))
        out.append((int(candidate), 0.5 * (1 - best) + rest, 0.5 * (1 - worst) + rest))
    return out


def search_blend_weights(rows: DataFrame, n_candidates: int = 70, seed: int = 42) -> tuple[dict, DataFrame]:
    """The best of ``n_candidates`` seeded weight sets (lowest composite, earliest on ties), and what the last ones scored.

    ``rows`` holds ``y`` and the three clipped scores. Bounds from one pass rule out most
    candidates; only those that can still win are evaluated exactly.
    """
    cands = random_weight_candidates(n_candidates, seed)
    bounds = composite_bounds(rows, cands)
    limit = min((high for _, _, high in bounds), default=0.0) + 1e-9
    able = {k for k, low, _ in bounds if not low > limit}  # without a class the bounds are unknown and all stay
    # Persisted while the grouped metrics read the remaining candidates' rows several times.
    expanded = expand_candidates(rows, [c for c in cands if c["candidate"] in able] or cands[:1]).persist()
    evaluated = M.evaluate(expanded, ["candidate"])
    scored = rows.sparkSession.createDataFrame(evaluated.collect(), evaluated.schema)
    expanded.unpersist()
    best = scored.orderBy(F.col("composite").asc_nulls_last(), "candidate").first()
    chosen = next(c for c in cands if c["candidate"] == best["candidate"])
    return {**chosen, "composite": best["composite"]}, scored


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded search over 70 blend weight sets (thirds included) minimising the composite."""
    best, _ = search_blend_weights(_complete_rows(spark, data_dir))
    return spark.createDataFrame(
        [(best["gbm_classifier"], best["coarse_classifier"], best["gbm_regressor"], best["composite"])],
        "w_gbm_classifier double, w_coarse_classifier double, w_gbm_regressor double, composite double")


# ---- DuckDB reference SQL (tests compare the jobs above with these) ----------


_LONG = S.scored_long()


def _metrics_sql(groups: str, cols: str, src_sql: str = _LONG) -> str:
    return f"WITH s AS ({src_sql}), {S.metrics_select(groups)} SELECT {cols} FROM res"


ROC_AUC_SQL = _metrics_sql("model", "model, n, positives, auc")
BRIER_SCORE_SQL = f"SELECT model, count(*) AS n, avg((p - y) * (p - y)) AS brier FROM ({_LONG}) GROUP BY model"
RMSE_SQL = f"SELECT model, count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse FROM ({_LONG}) GROUP BY model"
LOG_LOSS_SQL = (f"SELECT model, count(*) AS n, -avg(y * ln(q) + (1 - y) * ln(1 - q)) AS log_loss FROM ("
                f"SELECT *, least(greatest(p, 1e-15), 1 - 1e-15) AS q FROM ({_LONG})) GROUP BY model")
CALIBRATION_ERROR_SQL = _metrics_sql("model", "model, n, ece")
COMPOSITE_SCORE_SQL = _metrics_sql("model", "model, n, 0.5 * (1 - auc) + 0.25 * brier + 0.25 * ece AS composite")
METRICS_BY_TEST_TYPE_SQL = _metrics_sql(
    "model, test", "model, test, n, auc, brier, ece, 0.5 * (1 - auc) + 0.25 * brier + 0.25 * ece AS composite")
RELIABILITY_BINS_SQL = (f"SELECT model, CAST(least(floor(p * 15), 14) AS INTEGER) AS bin, count(*) AS n, "
                        f"avg(p) AS mean_score, avg(y) AS positive_rate FROM ({_LONG}) GROUP BY model, bin")

_CLIP = "CASE WHEN isnan({c}) THEN {c} WHEN {c} < 0 THEN 0.0 WHEN {c} > 1 THEN 1.0 ELSE {c} END"
_DISTINCT = "SELECT DISTINCT test_id, gbm_classifier, gbm_regressor, coarse_classifier FROM model_scores"
_OK = " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in MODELS)

CLIP_PROBABILITY_SQL = "SELECT test_id, " + ", ".join(
    _CLIP.replace("{c}", m) + f" AS {m}" for m in MODELS) + f" FROM ({_DISTINCT})"

BLEND_MEAN_SQL = (f"SELECT test_id, CASE WHEN {_OK} THEN (gbm_classifier + "
                  f"{_CLIP.replace('{c}', 'gbm_regressor')} + coarse_classifier) / 3 END AS blend FROM ({_DISTINCT})")

BLEND_WEIGHTED_SQL = (f"SELECT test_id, CASE WHEN {_OK} THEN least(greatest(0.5474 * gbm_classifier + 0.3271 * "
                      f"coarse_classifier + 0.1256 * {_CLIP.replace('{c}', 'gbm_regressor')}, 0.0), 1.0) END AS blend "
                      f"FROM ({_DISTINCT})")

PREDICTION_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, count(*) AS row_count, count(*) FILTER (WHERE {m} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE isnan({m})) AS nan_count, "
    f"count(*) FILTER (WHERE NOT isnan({m}) AND ({m} < 0 OR {m} > 1)) AS out_of_range_count FROM model_scores"
    for m in MODELS)

_MODEL_REPORT_SRC = (_LONG + " UNION ALL SELECT test_id, test, label, 'blend' AS model, (" + " + ".join(
    _CLIP.replace("{c}", m) for m in MODELS) + ") / 3 AS p, CAST(label AS DOUBLE) AS y FROM "
    f"(SELECT d.*, l.test, l.label FROM ({_DISTINCT}) d JOIN train_labels l USING (test_id)) WHERE {_OK}")
MODEL_REPORT_SQL = _metrics_sql("model", "model, n, auc, brier, ece, 0.5 * (1 - auc) + 0.25 * brier + 0.25 * ece "
                                         "AS composite", _MODEL_REPORT_SRC)


def _candidates_src() -> str:
    rows = []
    for c in NAMED_CANDIDATES:
        w = " + ".join(f"{c[m]} * {_CLIP.replace('{c}', m)}" for m in MODELS)
        rows.append(f"SELECT '{c['candidate']}' AS candidate, least(greatest({w}, 0.0), 1.0) AS p, "
                    f"CAST(label AS DOUBLE) AS y FROM j")
    return (f"WITH j AS (SELECT d.*, l.test, l.label FROM ({_DISTINCT}) d JOIN train_labels l USING (test_id) "
            f"WHERE {_OK}) " + " UNION ALL ".join(rows))


BLEND_CANDIDATES_SCORE_SQL = _metrics_sql(
    "candidate", "candidate, n, auc, brier, ece, 0.5 * (1 - auc) + 0.25 * brier + 0.25 * ece AS composite",
    _candidates_src())
