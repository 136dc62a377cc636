"""Boosted-tree models on the wide feature table with MLlib.

* Inputs: the test type (an indexed category), decoded age and month, and the
  508 features of the wide table. MLlib trees reject missing values, so each
  feature is filled with a value below its training minimum (learned from the
  training rows and saved with the model); trees can then still split missing
  values apart.
* The model settings (learning rate, depth, sampling, bins) map onto
  ``GBTClassifier`` / ``GBTRegressor`` parameters; settings MLlib lacks are
  mapped to their nearest equivalents (see ``BoostSettings``).
* Early stopping: MLlib stops on a tolerance, not on patience, so the model is
  fitted for the round budget and the patience rule is applied to the
  per-round validation curve. Scores at the kept round are the sum of the first
  ``k`` trees, so the budget is fitted once.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import spec
from ..functions.text import q
from ..session import reliable_checkpoint

NUMERIC_INPUTS = ["age", "test_date_year", "test_date_month"] + spec.wide_feature_names()
CATEGORY_INPUT = "test"
FEATURE_NAMES = [CATEGORY_INPUT] + NUMERIC_INPUTS

# Spark reads Parquet in column batches only up to 100 columns (spark.sql.codegen.maxFields); wider reads go row by row.
COLUMNS_AT_ONCE = 64


@dataclass(frozen=True)
class BoostSettings:
    """One boosted model. ``monitor`` is the validation metric the patience rule watches."""

    kind: str = "classifier"            # classifier | regressor
    step_size: float = 0.02409
    max_depth: int = 6
    max_bins: int = 32
    subsample: float = 0.8459
    feature_fraction: float = 0.6211
    min_instances: int = 1
    min_info_gain: float = 0.0
    max_rounds: int = 2000
    patience: int = 100
    monitor: str = "log_loss"           # log_loss | rmse | auc
    seed: int = 42

    def with_budget(self, rounds: int) -> "BoostSettings":
        return replace(self, max_rounds=rounds)


def depth_for(max_depth: int, num_leaves: int) -> int:
    """Nearest MLlib depth for a leaf-wise tree: a tree with ``num_leaves`` leaves
    needs at least log2(num_leaves) levels; a positive ``max_depth`` caps it."""
    d = max(1, math.ceil(math.log2(max(2, num_leaves))))
    return min(d, max_depth) if max_depth > 0 else d


# MLlib's first tree enters the ensemble unshrunk (weight 1, no start from the
# base rate), so its leaf means must rest on enough rows to be stable; every
# model keeps at least this many rows per leaf.
MIN_LEAF_ROWS = 60


def regularised_min_instances(reg_lambda: float) -> int:
    """Nearest equivalent of an L2 leaf penalty: a larger minimum leaf size."""
    return MIN_LEAF_ROWS + int(round(10 * reg_lambda))


# Default settings of the three models (learning rate, depth or leaves,
# sampling, bins), with the MLlib equivalents described above.
MAIN_CLASSIFIER = BoostSettings(
    kind="classifier", step_size=0.02409, max_depth=depth_for(14, 46), subsample=0.8459,
    feature_fraction=0.6211, min_instances=regularised_min_instances(0.5656), min_info_gain=0.0,
    monitor="log_loss")
BRIER_REGRESSOR = replace(MAIN_CLASSIFIER, kind="regressor", monitor="rmse")
COARSE_CLASSIFIER = BoostSettings(
    kind="classifier", step_size=0.01078, max_depth=8, max_bins=45, subsample=1.0, feature_fraction=1.0,
    min_instances=regularised_min_instances(7.786 / 10), monitor="auc")

MODEL_SETTINGS = {"gbm_classifier": MAIN_CLASSIFIER, "gbm_regressor": BRIER_REGRESSOR,
                  "coarse_classifier": COARSE_CLASSIFIER}


# ---- inputs --------------------------------------------------------------------

def with_split(wide: DataFrame) -> DataFrame:
    """Add ``split``: 'train' before 2022, 'validation' from 2022, NULL otherwise.

    When one side would be empty, fall back to a seeded 80/20 split within each label.
    """
    from ..jobs.history import split_column, stratified_assignment
    year = F.expr("CASE WHEN substring(test_date, 1, 4) RLIKE '^[0-9]+$' "
                  "THEN CAST(substring(test_date, 1, 4) AS INT) END")
    out = wide.withColumn("split", split_column(year))
    sides = out.agg(F.count_if(F.col("split") == "train").alias("t"),
                    F.count_if(F.col("split") == "validation").alias("v")).first()
    if sides["t"] > 0 and sides["v"] > 0:
        return out
    return stratified_assignment(wide, label="label")


def learn_fills(train: DataFrame, names=NUMERIC_INPUTS) -> dict[str, float]:
    """Per feature, one below its training minimum (0 for a feature with no values)."""
    fills = {}
    for i in range(0, len(names), COLUMNS_AT_ONCE):
        some = names[i:i + COLUMNS_AT_ONCE]
        row = train.selectExpr(*[f"min(CAST({q(c)} AS DOUBLE)) AS {q(c)}" for c in some]).first()
        fills |= {c: (float(row[c]) - 1.0 if row[c] is not None else 0.0) for c in some}
    return fills


def fit_test_indexer(train: DataFrame) -> StringIndexerModel:
    """Category index of the test type; unseen values get the category count."""
    return StringIndexer(inputCol=CATEGORY_INPUT, outputCol="__test_index", stringOrderType="alphabetAsc",
                         handleInvalid="keep").fit(train.select(CATEGORY_INPUT))


def assemble(df: DataFrame, fills: dict[str, float], indexer: StringIndexerModel,
             features_col: str = "features", names=None) -> DataFrame:
    """Add the aligned, filled feature vector ``features_col`` to every row.

    Inputs missing from ``df`` are treated as missing values (filled); extra
    columns are ignored by the vector. All input columns are kept. ``names`` are the
    numeric inputs in the order the model was trained on (a saved model brings its own).
    """
    names = NUMERIC_INPUTS if names is None else names
    present = set(df.columns)
    tag = features_col
    fill_cols = [f"__f{tag}_{i}" for i in range(len(names))]
    exprs = [(f"coalesce(CAST({q(c)} AS DOUBLE), {fills[c]}D)" if c in present else f"{fills[c]}D") + f" AS `{fc}`"
             for c, fc in zip(names, fill_cols)]
    test = f"coalesce({q(CATEGORY_INPUT)}, '__missing__')" if CATEGORY_INPUT in present else "'__missing__'"
    staged = df.selectExpr("*", f"{test} AS `__c{tag}`", *exprs)
    idx = indexer.copy()
    idx.setInputCol(f"__c{tag}").setOutputCol(f"__i{tag}").setHandleInvalid("keep")
    indexed = idx.transform(staged)
    vec = VectorAssembler(inputCols=[f"__i{tag}"] + fill_cols, outputCol=features_col)
    return vec.transform(indexed).drop(f"__c{tag}", f"__i{tag}", *fill_cols)


# ---- fitting and per-round scores ---------------------------------------------

def estimator(s: BoostSettings):
    common = dict(featuresCol="features", labelCol="label", maxIter=s.max_rounds, stepSize=s.step_size,
                  maxDepth=s.max_depth, maxBins=s.max_bins, subsamplingRate=s.subsample,
                  featureSubsetStrategy="all" if s.feature_fraction >= 1.0 else str(s.feature_fraction),
                  minInstancesPerNode=s.min_instances, minInfoGain=s.min_info_gain, seed=s.seed,
                  cacheNodeIds=s.max_depth >= 10, checkpointInterval=10)
    if s.kind == "regressor":
        return GBTRegressor(lossType="squared", **common)
    return GBTClassifier(lossType="logistic", **common)


def fit(train: DataFrame, s: BoostSettings):
    return estimator(s).fit(train.withColumn("label", F.col("label").cast("double")))


def load_model(path: str, kind: str):
    return (GBTRegressionModel if kind == "regressor" else GBTClassificationModel).load(path)


def round_margins(model, df: DataFrame, rounds: int, keep=("test_id", "label")) -> DataFrame:
    """One row per input row and round r < ``rounds``: the ensemble margin after round r.

    Each tree's prediction is a JVM-side projection; the running sums are one
    ``aggregate`` over the weighted predictions; the rounds are then exploded.
    """
    trees = model.trees[:rounds]
    weights = model.treeWeights[:rounds]
    out = df
    for i, tree in enumerate(trees):
        t = tree.copy()
        t.setFeaturesCol("features").setPredictionCol(f"__t{i}")
        out = t.transform(out)
    arr = ", ".join(f"{weights[i]}D * `__t{i}`" for i in range(len(trees)))
    cum = (f"aggregate(array({arr}), CAST(array() AS array<double>), "
           f"(acc, x) -> concat(acc, array(coalesce(try_element_at(acc, -1), 0D) + x)))")
    return out.selectExpr(*[q(c) for c in keep], f"posexplode({cum}) AS (round, margin)")


def add_margin(model, df: DataFrame, rounds: int, out_col: str, features_col: str = "features") -> DataFrame:
    """Add ``out_col``: the ensemble margin of the first ``rounds`` trees (all columns kept)."""
    trees = model.trees[:rounds]
    weights = model.treeWeights[:rounds]
    out = df
    tcols = []
    for i, tree in enumerate(trees):
        t = tree.copy()
        col = f"__t{i}_{out_col}"
        t.setFeaturesCol(features_col).setPredictionCol(col)
        out = t.transform(out)
        tcols.append(col)
    total = " + ".join(f"{weights[i]}D * `{c}`" for i, c in enumerate(tcols)) or "0D"
    return out.selectExpr("*", f"{total} AS {q(out_col)}").drop(*tcols)


def probability(kind: str, margin: str = "margin") -> F.Column:
    """MLlib's positive-class probability is sigmoid(2 * margin); a regressor's score is its margin clipped."""
    if kind == "regressor":
        return F.expr(f"CASE WHEN {margin} < 0 THEN 0D WHEN {margin} > 1 THEN 1D ELSE {margin} END")
    return F.expr(f"1D / (1D + exp(-2D * {margin}))")


def per_round_metrics(model, df: DataFrame, rounds: int, kind: str) -> DataFrame:
    """Per round: n, log loss (or RMSE for a regressor on the raw margin) and exact AUC."""
    from ..operators import metrics as M
    # Stored: the grouped AUC reads the per-round scores several times.
    long = reliable_checkpoint(round_margins(model, df, rounds))
    if kind == "regressor":
        scored = long.select("round", F.col("margin").alias("p"), F.col("label").cast("double").alias("y"))
        return scored.groupBy("round").agg(
            F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("p") - F.col("y"), 2))).alias("rmse"))
    scored = long.select("round", probability("classifier").alias("p"), F.col("label").cast("double").alias("y"))
    ll = M.brier_rmse_logloss(scored, ["round"]).select("round", "n", "log_loss")
    auc = M.roc_auc(scored, ["round"]).select("round", "auc")
    return ll.join(auc, "round")


def kept_round(curve_rows: list, monitor: str, patience: int) -> tuple[int, bool]:
    """Best round under the patience rule over a per-round curve (sorted by round).

    A round improves when strictly better than every earlier round; training
    stops at the first round ``patience`` rounds after the latest improvement.
    Returns (best round, whether the stop fired). The curve has one row per
    round of a bounded budget, so this runs on the driver.
    """
    larger_better = monitor == "auc"
    best_val, best_round = None, 0
    for r in curve_rows:
        v = r[monitor]
        if v is None:
            continue
        better = best_val is None or (v > best_val if larger_better else v < best_val)
        if better:
            best_val, best_round = v, r["round"]
        elif r["round"] - best_round >= patience:
            return best_round, True
    return best_round, False


@dataclass
class FittedBoost:
    name: str
    settings: BoostSettings
    model: object
    best_round: int          # 0-based round kept; the model scores with best_round + 1 trees
    stopped: bool
    curve: list
    path: str | None = None  # where the model is saved

    def add_score(self, assembled: DataFrame, out_col: str, features_col: str = "features") -> DataFrame:
        """Add ``out_col``: probability of label 1 (regressor clipped to [0, 1]) at the kept round."""
        m = add_margin(self.model, assembled, self.best_round + 1, f"__m_{out_col}", features_col)
        return m.withColumn(out_col, probability(self.settings.kind, f"`__m_{out_col}`")).drop(f"__m_{out_col}")

    def score(self, assembled: DataFrame, keep=("test_id", "label")) -> DataFrame:
        """``score`` beside the ``keep`` columns."""
        return self.add_score(assembled, "score").select(*keep, "score")

    def meta(self) -> dict:
        return {"name": self.name, "settings": asdict(self.settings), "best_round": self.best_round,
                "stopped": self.stopped}


def validation_curve(model, valid: DataFrame, s: BoostSettings) -> list[dict]:
    """Per-round validation value of the monitored metric.

    Log loss and RMSE come from MLlib's one-pass ``evaluateEachIteration``
    (its logistic loss is twice the binary cross-entropy); AUC needs the
    per-round scores and uses the grouped exact AUC.
    """
    if s.monitor == "auc":
        rows = per_round_metrics(model, valid, len(model.trees), s.kind).orderBy("round").collect()
        return [{"round": r["round"], "auc": r["auc"], "log_loss": r["log_loss"]} for r in rows]
    data = valid.withColumn("label", F.col("label").cast("double"))
    if s.kind == "regressor":
        losses = model.evaluateEachIteration(data, "squared")
    else:
        losses = model.evaluateEachIteration(data)
    if s.monitor == "rmse":
        return [{"round": i, "rmse": math.sqrt(v)} for i, v in enumerate(losses)]
    return [{"round": i, "log_loss": v / 2.0} for i, v in enumerate(losses)]


def train_with_patience(name: str, train: DataFrame, valid: DataFrame, s: BoostSettings) -> FittedBoost:
    """Fit the round budget, evaluate every round on the validation rows, keep the best round."""
    model = fit(train, s)
    curve = validation_curve(model, valid, s)
    best, stopped = kept_round(curve, s.monitor, s.patience)
    return FittedBoost(name, s, model, best, stopped, curve)


def save_fitted(fb: FittedBoost, path: str, spark) -> None:
    import json
    fb.path = f"{path}/model"
    fb.model.write().overwrite().save(fb.path)
    meta = dict(fb.meta(), curve=fb.curve)
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_fitted(path: str, spark) -> FittedBoost:
    import json
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    s = BoostSettings(**meta["settings"])
    return FittedBoost(meta["name"], s, load_model(f"{path}/model", s.kind), meta["best_round"], meta["stopped"],
                       meta["curve"], f"{path}/model")


def learning_curve_table(model, train: DataFrame, valid: DataFrame, rounds: int) -> DataFrame:
    """Per round: training and validation log loss and validation AUC.

    Log losses come from MLlib's one-pass per-round loss (twice the binary
    cross-entropy of sigmoid(2 * margin)); the AUC from per-round scores.
    """
    spark = train.sparkSession
    tl = model.evaluateEachIteration(train.withColumn("label", F.col("label").cast("double")))[:rounds]
    vl = model.evaluateEachIteration(valid.withColumn("label", F.col("label").cast("double")))[:rounds]
    losses = spark.createDataFrame([(i, tl[i] / 2.0, vl[i] / 2.0) for i in range(len(tl))],
                                   "round int, train_log_loss double, valid_log_loss double")
    auc = per_round_metrics(model, valid, rounds, "classifier").select("round", F.col("auc").alias("valid_auc"))
    return losses.join(auc, "round").select(F.col("round").cast("int").alias("iter"), "train_log_loss",
                                            "valid_log_loss", "valid_auc")


def kept_nodes(spark, fb: FittedBoost) -> DataFrame:
    """The node table of a saved model, of the trees it scores with: tree and the node's fields."""
    nodes = spark.read.parquet(f"{fb.path}/data")
    return nodes.where(F.col("treeID") <= fb.best_round).select(F.col("treeID").alias("tree"), "nodeData.*")


def importance_table(spark, fb: FittedBoost) -> DataFrame:
    """Feature name and its share of the total split gain: gain times rows, over all splits of the kept trees."""
    splits = kept_nodes(spark, fb).where("leftChild >= 0").groupBy(F.col("split.featureIndex").alias("at")).agg(
        F.sum(F.col("gain") * F.col("rawCount")).alias("gain")).collect()
    gains = {r["at"]: r["gain"] for r in splits}
    total = sum(gains.values()) or 1.0
    return spark.createDataFrame([(name, gains.get(i, 0.0) / total) for i, name in enumerate(FEATURE_NAMES)],
                                 "feature string, importance double")


def top_k(importances: DataFrame, k: int = 30) -> DataFrame:
    top = importances.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")
