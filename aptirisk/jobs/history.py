"""Labelled-spine and per-person history jobs.

Each job starts from the label spine left-joined on test_id to every sitting
row (repeats fan out, unmatched labels keep one row). Per-person values use the
skew-safe segmented history operator, so the placeholder person that holds a
large share of rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec
from . import sqlparts as S
from ..functions.lists import pooled_mean
from ..functions.text import decode_age, fractional_year, year_digits
from ..operators.history import LagSpec, gap_since, history_order_sequence, person_history, segment_sizes
from ..sources.tables import read_table, tagged_sittings
from .common import history_inputs, labelled_rows


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label with its sitting record: unmatched labels kept, repeated records fanned out."""
    rows = labelled_rows(spark, data_dir, columns=lambda lay: [
        F.col("test_id"), F.col("primary_key"), F.col("age").alias("age_text"), F.col("test_date")])
    return rows.select("test_id", "test", "label", "source", "primary_key", "age_text", "test_date")


def _history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(spark, data_dir, columns=history_inputs, spread_input=True)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve values from the same person's previous labelled sitting; A and B share one history."""
    rows = _history_rows(spark, data_dir)
    out = person_history(rows, [LagSpec(values=spec.LAG_VALUES)])
    return out.select("test_id", "primary_key", "label", *[f"prev_{v}" for v in spec.LAG_VALUES])


def segment_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the history jobs cut each person's rows into segments: shows whether the id prefix still suits the data."""
    rows = labelled_rows(spark, data_dir, columns=lambda lay: [
        F.col("test_id"), F.col("primary_key"), fractional_year("test_date").alias("test_date_numeric")])
    return segment_sizes(rows)


def test_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years since the same person's previous labelled sitting (only after a known date)."""
    rows = _history_rows(spark, data_dir).select("test_id", "primary_key", "test_date_numeric")
    out = person_history(rows, [LagSpec(values=("test_date_numeric",))])
    return out.select("test_id", "primary_key", "test_date_numeric", "prev_test_date_numeric",
                      gap_since().alias("test_gap_time"))


DELTA_ORDER = ("age", "a1_2_mean", "b10_1")


def delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in age band, A1-2 list mean and B10-1 score since the previous labelled sitting."""
    rows = _history_rows(spark, data_dir)
    out = person_history(rows, [LagSpec(values=DELTA_ORDER, order=DELTA_ORDER)])
    return out.select("test_id", "primary_key",
                      *[(F.col(v) - F.col(f"prev_{v}")).alias(o) for o, v in spec.DELTA_VALUES.items()])


def _profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(spark, data_dir, columns=lambda lay: [
        F.col("test_id"), F.col("primary_key"),
        fractional_year("test_date").alias("test_date_numeric"),
        decode_age("age").cast("double").alias("age")])


def person_profile_table(rows: DataFrame, key: str = "primary_key") -> DataFrame:
    """Per person: sitting counts by type, first/last known date and age statistics.

    A plain grouped aggregate: partial aggregation before the shuffle keeps even
    a very heavy person to one small partial row per task.
    """
    known = F.when(F.col("test_date_numeric") > 0, F.col("test_date_numeric"))
    agg = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("pk_test_count"),
        F.min(known).alias("pk_first_test_date"),
        F.max(known).alias("pk_last_test_date"),
        F.avg("age").alias("pk_mean_age"),
        F.min("age").cast("double").alias("pk_min_age"),
        F.max("age").cast("double").alias("pk_max_age"),
        F.count_if(F.col("test") == "A").alias("pk_a_test_count"),
        F.count_if(F.col("test") == "B").alias("pk_b_test_count"),
    )
    return agg.select(key, "pk_test_count", "pk_first_test_date", "pk_last_test_date", "pk_mean_age",
                      "pk_min_age", "pk_max_age",
                      (F.col("pk_last_test_date") - F.col("pk_first_test_date")).alias("pk_test_duration"),
                      (F.col("pk_max_age") - F.col("pk_min_age")).alias("pk_age_range"),
                      "pk_a_test_count", "pk_b_test_count")


def person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person: labelled sittings by type, first and last test date, age statistics."""
    return person_profile_table(_profile_rows(spark, data_dir))


def attach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled sitting with its person's ten profile values (NULL without a person)."""
    rows = _profile_rows(spark, data_dir)
    out = person_history(rows, [], profile=True)
    return out.select("test_id", "primary_key", *spec.PROFILE_COLUMNS)


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sittings numbered in history order: person (NULL last), test date, sitting id."""
    rows = _profile_rows(spark, data_dir).select("test_id", "primary_key", "test_date_numeric")
    order = [F.col("primary_key").asc_nulls_last(), F.col("test_date_numeric").asc(), F.col("test_id").asc()]
    return history_order_sequence(rows, order).select("seq", "test_id", "primary_key", "test_date_numeric")


def reaction_time_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sitting: change of pooled mean reaction time since the person's previous sitting."""
    rows = tagged_sittings(spark, data_dir, columns=lambda lay: [
        F.col("test_id"), F.col("primary_key"),
        fractional_year("test_date").alias("test_date_numeric"),
        pooled_mean(lay.time_lists).alias("mean_rt")], spread_input=True)
    out = person_history(rows, [LagSpec(values=("test_date_numeric", "mean_rt"), order=("mean_rt",))])
    return out.select("test_id", "primary_key", "test_date_numeric", "mean_rt", "prev_mean_rt",
                      (F.col("mean_rt") - F.col("prev_mean_rt")).alias("rt_change"),
                      gap_since().alias("gap_years"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per test type and label (each match of a repeated sitting counts)."""
    rows = labelled_rows(spark, data_dir, columns=lambda lay: [F.col("test_id")])
    return rows.groupBy("test", "label").agg(F.count(F.lit(1)).alias("n"))


def split_column(year) -> F.Column:
    return (F.when((year > 0) & (year < spec.VALIDATION_FROM_YEAR), F.lit("train"))
            .when(year >= spec.VALIDATION_FROM_YEAR, F.lit("validation")))


def _year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(spark, data_dir, columns=lambda lay: [
        F.col("test_id"), year_digits("test_date").alias("year")])


def stratified_assignment(df: DataFrame, label: str = "label", key: str = "test_id",
                          fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split within each label, fixed by ``seed`` and the key alone.

    Rows are ranked by a seeded hash of the key within their label; the lowest
    ``round(fraction * n)`` go to validation. The rank comes from hash-bucket
    counts (a small table) plus a rank inside each bucket, so no label class is
    gathered into one task.
    """
    h = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    buckets = 1024
    with_h = df.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets)))
    # Order by (bucket, hash, key) within the label: ties broken by key, so fully deterministic.
    bcounts = with_h.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__bn"))
    wl = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bcounts.select(label, "__b", F.coalesce(F.sum("__bn").over(wl), F.lit(0)).alias("__off"),
                             F.sum("__bn").over(Window.partitionBy(label)).alias("__n"))
    wb = Window.partitionBy(label, "__b").orderBy("__h", key)
    ranked = with_h.withColumn("__r", F.row_number().over(wb)).join(offsets, [label, "__b"])
    cut = F.round(F.col("__n") * F.lit(fraction))
    pos = F.col("__off") + F.col("__r")
    return ranked.select(*df.columns, F.when(pos <= cut, F.lit("validation")).otherwise(F.lit("train"))
                         .alias("split"))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows before 2022, validation from 2022; stratified 80/20 if one side is empty."""
    rows = _year_rows(spark, data_dir).select("test_id", "label", "year")
    split = rows.select("test_id", "label", "year", split_column(F.col("year")).alias("split"))
    sides = split.agg(F.count_if(F.col("split") == "train").alias("t"),
                      F.count_if(F.col("split") == "validation").alias("v")).first()
    if sides["t"] > 0 and sides["v"] > 0:
        return split
    return stratified_assignment(rows, label="label").select("test_id", "label", "year", "split")


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and positive rate per time split and test type."""
    rows = labelled_rows(spark, data_dir, columns=lambda lay: [
        F.col("test_id"), year_digits("test_date").alias("year")])
    split = F.coalesce(split_column(F.col("year")), F.lit("none"))
    return (rows.groupBy(split.alias("split"), "test")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("label").cast("long").alias("positives"))
            .withColumn("positive_rate", F.col("positives") / F.col("n_rows")))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback 80/20 split within each label, repeatable with seed 42."""
    labels = read_table(spark, data_dir, "train_labels").select("test_id", "label")
    return stratified_assignment(labels).select("test_id", "label", "split")


def test_type_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test type as a category index learned from the training labels (unseen -> count).

    An MLlib ``StringIndexer`` in ascending binary order; the fitted model holds
    only the distinct categories.
    """
    from pyspark.ml.feature import StringIndexer

    labels = read_table(spark, data_dir, "train_labels")
    requests = read_table(spark, data_dir, "score_requests")
    indexer = StringIndexer(inputCol="test", outputCol="test_index", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(labels.select("test"))
    rows = (labels.select("test_id", F.lit("train").alias("origin"), "test")
            .unionByName(requests.select("test_id", F.lit("request").alias("origin"), "test")))
    return indexer.transform(rows).select("test_id", "origin", "test", "test_index")


# ---- DuckDB reference SQL (tests compare the jobs above with these) ----------


_BASE = S.labelled_base()

ATTACH_FEATURES_SQL = (
    "SELECT l.test_id, l.test, l.label, s.source, s.primary_key, s.age AS age_text, s.test_date "
    "FROM train_labels l LEFT JOIN (" + S.sittings_union("test_id, primary_key, age, test_date",
                                                         "test_id, primary_key, age, test_date")
    + ") s ON l.test_id = s.test_id")


def _lag_sql(values, order, select_tail: str) -> str:
    ordcols = ["test_date_numeric", "test_id"] + [c for c in list(order) + list(values)
                                                  if c not in ("test_date_numeric", "test_id")]
    ob = ", ".join(f"{c} ASC NULLS FIRST" for c in dict.fromkeys(ordcols))
    lags = ", ".join(f"CASE WHEN primary_key IS NULL THEN NULL ELSE lag({v}) OVER "
                     f"(PARTITION BY primary_key ORDER BY {ob}) END AS prev_{v}" for v in values)
    return f"SELECT *, {lags} FROM ({_BASE})" if not select_tail else \
        f"SELECT {select_tail} FROM (SELECT *, {lags} FROM ({_BASE}))"


LAG_FEATURES_SQL = _lag_sql(spec.LAG_VALUES, (), "test_id, primary_key, label, " + ", ".join(
    f"prev_{v}" for v in spec.LAG_VALUES))

TEST_GAP_SQL = _lag_sql(("test_date_numeric",), (), (
    "test_id, primary_key, test_date_numeric, prev_test_date_numeric, "
    "CASE WHEN prev_test_date_numeric > 0 THEN test_date_numeric - prev_test_date_numeric END AS test_gap_time"))

DELTA_FEATURES_SQL = _lag_sql(DELTA_ORDER, DELTA_ORDER, "test_id, primary_key, " + ", ".join(
    f"{v} - prev_{v} AS {o}" for o, v in spec.DELTA_VALUES.items()))

_PROFILE = f"""
SELECT primary_key, count(*) AS pk_test_count,
  min(CASE WHEN test_date_numeric > 0 THEN test_date_numeric END) AS pk_first_test_date,
  max(CASE WHEN test_date_numeric > 0 THEN test_date_numeric END) AS pk_last_test_date,
  avg(age) AS pk_mean_age, min(age) AS pk_min_age, max(age) AS pk_max_age,
  max(CASE WHEN test_date_numeric > 0 THEN test_date_numeric END)
    - min(CASE WHEN test_date_numeric > 0 THEN test_date_numeric END) AS pk_test_duration,
  max(age) - min(age) AS pk_age_range,
  count(*) FILTER (WHERE test = 'A') AS pk_a_test_count, count(*) FILTER (WHERE test = 'B') AS pk_b_test_count
FROM ({_BASE}) WHERE primary_key IS NOT NULL GROUP BY primary_key"""

PERSON_PROFILE_SQL = _PROFILE

ATTACH_PROFILE_SQL = (f"SELECT b.test_id, b.primary_key, " + ", ".join(f"p.{c}" for c in spec.PROFILE_COLUMNS)
                      + f" FROM ({_BASE}) b LEFT JOIN ({_PROFILE}) p ON b.primary_key = p.primary_key")

REACTION_TIME_CHANGE_SQL = f"""
SELECT test_id, primary_key, test_date_numeric, mean_rt, prev_mean_rt, mean_rt - prev_mean_rt AS rt_change,
  CASE WHEN prev_date > 0 THEN test_date_numeric - prev_date END AS gap_years
FROM (SELECT *,
  CASE WHEN primary_key IS NULL THEN NULL ELSE lag(mean_rt) OVER w END AS prev_mean_rt,
  CASE WHEN primary_key IS NULL THEN NULL ELSE lag(test_date_numeric) OVER w END AS prev_date
  FROM ({S.sittings_union(
      "test_id, primary_key, " + S.frac_year("test_date") + " AS test_date_numeric, list_avg("
      + " || ".join(f"coalesce({S.values(c)}, [])" for c in spec.A.time_lists) + ") AS mean_rt",
      "test_id, primary_key, " + S.frac_year("test_date") + " AS test_date_numeric, list_avg("
      + " || ".join(f"coalesce({S.values(c)}, [])" for c in spec.B.time_lists) + ") AS mean_rt")})
  WINDOW w AS (PARTITION BY primary_key ORDER BY test_date_numeric ASC NULLS FIRST, test_id ASC NULLS FIRST,
               mean_rt ASC NULLS FIRST))"""

CLASS_COUNTS_SQL = f"SELECT test, label, count(*) AS n FROM ({_BASE}) GROUP BY test, label"

_YEAR = ("CASE WHEN regexp_full_match(substring(test_date, 1, 4), '[0-9]+') "
         "THEN CAST(substring(test_date, 1, 4) AS INTEGER) END")
_SPLIT = "CASE WHEN year > 0 AND year < 2022 THEN 'train' WHEN year >= 2022 THEN 'validation' END"

TIME_SPLIT_SQL = f"SELECT test_id, label, year, {_SPLIT} AS split FROM (SELECT *, {_YEAR} AS year FROM ({_BASE}))"

SPLIT_LABEL_COUNTS_SQL = (f"SELECT coalesce({_SPLIT}, 'none') AS split, test, count(*) AS n_rows, "
                          f"CAST(sum(label) AS BIGINT) AS positives, sum(label) / count(*) AS positive_rate "
                          f"FROM (SELECT *, {_YEAR} AS year FROM ({_BASE})) GROUP BY 1, 2")

SORT_HISTORY_SQL = (f"SELECT row_number() OVER (ORDER BY primary_key ASC NULLS LAST, test_date_numeric, test_id) AS seq, "
                    f"test_id, primary_key, test_date_numeric FROM ({_BASE})")
