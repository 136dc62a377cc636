"""Jobs over the boosting-round training log: early stopping, timing and reports.

A run holds at most its round budget of rows, so per-run windows are bounded
groups; everything else is a grouped aggregate with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

PATIENCE = 100
# The monitored metric: validation AUC (higher is better) for the coarse
# classifier, validation loss (lower is better) for every other model.
AUC_MONITORED = ("coarse_classifier",)


def distinct_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round log without repeated blocks: rows equal in (run_id, iter) are copies."""
    return read_table(spark, data_dir, "round_log").dropDuplicates(["run_id", "iter"])


def monitored_value(model: str = "model") -> Column:
    """The monitored value oriented so that larger is better."""
    return F.when(F.col(model).isin(*AUC_MONITORED), F.col("test_auc")).otherwise(-F.col("test_loss"))


def raw_monitored(model: str = "model") -> Column:
    return F.when(F.col(model).isin(*AUC_MONITORED), F.col("test_auc")).otherwise(F.col("test_loss"))


def apply_patience(rounds: DataFrame, patience: int = PATIENCE, run: str = "run_id", it: str = "iter",
                   score: Column | None = None) -> DataFrame:
    """Best and stopping round of each run under ``patience``-round early stopping.

    ``score`` is the monitored value, larger is better. A round improves when it
    is strictly better than every earlier round; the run stops at the first
    round exactly ``patience`` rounds after its latest improving round.
    Columns: run, best_iter, stop_iter, stopped, rounds_logged.
    """
    score = score if score is not None else monitored_value()
    r = rounds.withColumn("__v", score)
    w_before = Window.partitionBy(run).orderBy(it).rowsBetween(Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy(run).orderBy(it).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("__best_before", F.max("__v").over(w_before))
    r = r.withColumn("__improves", F.col("__best_before").isNull() | (F.col("__v") > F.col("__best_before")))
    r = r.withColumn("__latest", F.max(F.when(F.col("__improves"), F.col(it))).over(w_upto))
    r = r.withColumn("__fires", (F.col(it) - F.col("__latest")) == patience)
    agg = r.groupBy(run).agg(
        F.min(F.when(F.col("__fires"), F.col(it))).alias("__stop"),
        F.max(it).alias("__last"),
        F.max(F.when(F.col("__improves"), F.col(it))).alias("__best_all"),
        F.count_distinct(it).alias("rounds_logged"))
    # The latest improving round at the stop is the stop round minus the patience.
    return agg.select(
        run,
        F.when(F.col("__stop").isNotNull(), F.col("__stop") - patience).otherwise(F.col("__best_all"))
        .cast("int").alias("best_iter"),
        F.coalesce(F.col("__stop"), F.col("__last")).cast("int").alias("stop_iter"),
        F.col("__stop").isNotNull().alias("stopped"),
        "rounds_logged")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and stopping rounds of every logged run under 100-round patience."""
    rounds = distinct_rounds(spark, data_dir)
    stops = apply_patience(rounds)
    values = rounds.select("run_id", "model", F.col("iter").alias("best_iter"),
                           raw_monitored().alias("best_value"))
    return stops.join(values, ["run_id", "best_iter"]).select(
        "run_id", "model", "best_iter", "best_value", "stop_iter", "stopped", "rounds_logged")


def _best_struct() -> Column:
    """Earliest round with the best monitored value, as a struct to take the max of."""
    return F.struct(monitored_value().alias("v"), (-F.col("iter")).alias("neg_iter"),
                    F.col("iter").alias("iter"), F.col("passed_ms").alias("passed_ms"),
                    F.col("test_loss").alias("test_loss"), F.col("test_auc").alias("test_auc"))


def training_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rounds, total and per-round time, first-round time and time to the best round."""
    rounds = distinct_rounds(spark, data_dir)
    agg = rounds.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.count(F.lit(1)).alias("rounds"),
        F.max(F.struct("iter", "passed_ms"))["passed_ms"].alias("total_ms"),
        F.min(F.when(F.col("iter") == 0, F.col("passed_ms"))).alias("first_round_ms"),
        F.max(_best_struct()).alias("__best"))
    return agg.select("run_id", "model", "rounds", "total_ms",
                      (F.col("total_ms") / F.col("rounds")).alias("mean_ms_per_round"),
                      "first_round_ms", F.col("__best.iter").cast("int").alias("best_iter"),
                      F.col("__best.passed_ms").alias("ms_to_best"))


def training_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: losses and AUC at the first, best and last rounds."""
    rounds = distinct_rounds(spark, data_dir)
    vals = ["learn_loss", "test_loss", "test_auc"]
    agg = rounds.groupBy("run_id").agg(
        F.first("model").alias("model"),
        F.min(F.struct("iter", *vals)).alias("__first"),
        F.max(F.struct("iter", *vals)).alias("__last"),
        F.max(_best_struct()).alias("__best"))
    return agg.select(
        "run_id", "model",
        F.when(F.col("__first.iter") == 0, F.col("__first.learn_loss")).alias("first_learn_loss"),
        F.when(F.col("__first.iter") == 0, F.col("__first.test_loss")).alias("first_test_loss"),
        F.when(F.col("__first.iter") == 0, F.col("__first.test_auc")).alias("first_test_auc"),
        F.col("__best.iter").cast("int").alias("best_iter"),
        F.col("__best.test_loss").alias("best_test_loss"),
        F.col("__best.test_auc").alias("best_test_auc"),
        F.col("__last.iter").cast("int").alias("last_iter"),
        F.col("__last.learn_loss").alias("last_learn_loss"),
        F.col("__last.test_loss").alias("last_test_loss"),
        F.col("__last.test_auc").alias("last_test_auc"))


# ---- DuckDB reference SQL (tests compare the jobs above with these) ----------

_ROUNDS = "SELECT DISTINCT * FROM round_log"
_MON = "CASE WHEN model = 'coarse_classifier' THEN test_auc ELSE -test_loss END"
_RAW = "CASE WHEN model = 'coarse_classifier' THEN test_auc ELSE test_loss END"
_BEST = (f"SELECT run_id, arg_max(iter, struct_pack(v := {_MON}, i := -iter)) AS best_iter FROM ({_ROUNDS}) "
         f"GROUP BY run_id")

TRAINING_TIME_SUMMARY_SQL = f"""
SELECT r.run_id, any_value(r.model) AS model, count(*) AS rounds, arg_max(r.passed_ms, r.iter) AS total_ms,
  arg_max(r.passed_ms, r.iter) / count(*) AS mean_ms_per_round,
  max(r.passed_ms) FILTER (WHERE r.iter = 0) AS first_round_ms, CAST(any_value(b.best_iter) AS INTEGER) AS best_iter,
  max(r.passed_ms) FILTER (WHERE r.iter = b.best_iter) AS ms_to_best
FROM ({_ROUNDS}) r JOIN ({_BEST}) b USING (run_id) GROUP BY r.run_id"""

TRAINING_LOG_REPORT_SQL = f"""
SELECT r.run_id, any_value(r.model) AS model,
  max(learn_loss) FILTER (WHERE iter = 0) AS first_learn_loss, max(test_loss) FILTER (WHERE iter = 0) AS first_test_loss,
  max(test_auc) FILTER (WHERE iter = 0) AS first_test_auc,
  CAST(any_value(b.best_iter) AS INTEGER) AS best_iter,
  max(test_loss) FILTER (WHERE iter = b.best_iter) AS best_test_loss, max(test_auc) FILTER (WHERE iter = b.best_iter) AS best_test_auc,
  CAST(max(iter) AS INTEGER) AS last_iter, arg_max(learn_loss, iter) AS last_learn_loss,
  arg_max(test_loss, iter) AS last_test_loss, arg_max(test_auc, iter) AS last_test_auc
FROM ({_ROUNDS}) r JOIN ({_BEST}) b USING (run_id) GROUP BY r.run_id"""

EARLY_STOPPING_SQL = f"""
WITH r AS (SELECT run_id, model, iter, {_MON} AS v, {_RAW} AS raw FROM ({_ROUNDS})),
imp AS (SELECT *, coalesce(v > max(v) OVER (PARTITION BY run_id ORDER BY iter ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS improves FROM r),
lat AS (SELECT *, max(CASE WHEN improves THEN iter END) OVER (PARTITION BY run_id ORDER BY iter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest FROM imp),
agg AS (SELECT run_id, any_value(model) AS model, min(iter) FILTER (WHERE iter - latest = {PATIENCE}) AS stop,
  max(iter) AS last, max(iter) FILTER (WHERE improves) AS best_all, count(DISTINCT iter) AS rounds_logged FROM lat GROUP BY run_id)
SELECT a.run_id, a.model, CAST(coalesce(a.stop - {PATIENCE}, a.best_all) AS INTEGER) AS best_iter, r.raw AS best_value,
  CAST(coalesce(a.stop, a.last) AS INTEGER) AS stop_iter, a.stop IS NOT NULL AS stopped, a.rounds_logged
FROM agg a JOIN r ON r.run_id = a.run_id AND r.iter = coalesce(a.stop - {PATIENCE}, a.best_all)"""
