"""Per-sitting feature jobs: decoders, list parsers, list statistics, contrasts,
scores and the featurised A and B tables.

Every job here is a narrow projection of a sitting scan: one stage, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from . import sqlparts as S
from ..functions import lists as L
from ..functions.text import date_month, date_year, decode_age, fractional_year, q, to_number
from ..operators.featurize import featurize
from ..sources.tables import empty_sittings, read_sittings, read_optional_sittings, spread, tagged_sittings


def age_band_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band text ('40a', '40b') of every sitting decoded into whole years."""
    return tagged_sittings(spark, data_dir, columns=lambda lay: [
        F.col("test_id"), F.col("age").alias("age_text"), decode_age("age").alias("age")
    ]).withColumnRenamed("source", "test").select("test_id", "test", "age_text", "age")


def test_month_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """YYYYMM test month of every sitting split into year, month and fractional year."""
    return tagged_sittings(spark, data_dir, columns=lambda lay: [
        F.col("test_id"), F.col("test_date"),
        date_year("test_date").alias("year"), date_month("test_date").alias("month"),
        fractional_year("test_date").alias("year_fraction"),
    ]).withColumnRenamed("source", "test").select("test_id", "test", "test_date", "year", "month",
                                                 "year_fraction")


def lenient_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five A reaction-time lists as number arrays, bad tokens kept as NULL in place."""
    a = read_sittings(spark, data_dir, "A")
    return a.select("test_id", *[L.parse_lenient(c).alias(c) for c in spec.A.time_lists])


def strict_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """B lists b1_3, b4_1, b4_2 parsed strictly: blanks dropped, one bad token empties the list."""
    b = read_sittings(spark, data_dir, "B")
    return b.select("test_id", *[L.parse_strict(c).alias(c) for c in ("b1_3", "b4_1", "b4_2")])


STAT_FIELDS = [("mean", "double"), ("std", "double"), ("min", "double"), ("max", "double"),
               ("median", "double"), ("count", "int"), ("nan_count", "int"), ("cv", "double"),
               ("sum", "double"), ("non_nan_count", "int")]


def _long_list_stats(df: DataFrame, layout: spec.Layout, narrow: bool = False) -> DataFrame:
    """One row per sitting and list with its ten statistics (unpivot without shuffle)."""
    wide = L.list_stats(spread(df), layout.lists, keep=["test_id"])

    def typed(n, s, t):
        t = "float" if narrow and t == "double" else t
        return f"'{s}', CAST({q(n + '_' + s)} AS {t})"

    rows = ", ".join(f"named_struct('list', '{n}', {', '.join(typed(n, s, t) for s, t in STAT_FIELDS)})"
                     for n in layout.lists)
    return wide.selectExpr("test_id", f"inline(array({rows}))")


def a_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten statistics of each of the 29 A trial lists, one row per sitting and list."""
    return _long_list_stats(read_sittings(spark, data_dir, "A"), spec.A)


def b_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten statistics of each of the 15 B trial lists, one row per sitting and list."""
    return _long_list_stats(read_sittings(spark, data_dir, "B"), spec.B)


def narrow_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statistics of all sittings with non-count values stored as 4-byte floats."""
    a = _long_list_stats(read_sittings(spark, data_dir, "A"), spec.A, narrow=True)
    b = _long_list_stats(read_sittings(spark, data_dir, "B"), spec.B, narrow=True)
    return a.unionByName(b)


def _contrast(df: DataFrame, layout: spec.Layout) -> DataFrame:
    return L.run_chain(df, ["test_id"], [L.contrast_group(layout.contrast)])


def a4_stroop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """A4 Stroop interference and accuracies from aligned condition, response and time lists."""
    return _contrast(read_sittings(spark, data_dir, "A"), spec.A)


def b4_stroop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """B4 Stroop interference and accuracies; one code carries condition and correctness."""
    return _contrast(read_sittings(spark, data_dir, "B"), spec.B)


def b_error_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of wrong codes in nine B code lists of each sitting."""
    b = read_sittings(spark, data_dir, "B")
    errs = spec.B.error_lists
    return L.run_chain(b, ["test_id"], [L.error_ratio_group(n, codes) for n, codes in errs.items()])


ALL_SCORES = spec.A.scores + spec.B.scores


def score_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twenty score cells of A and B sittings as numbers; unreadable text is NULL."""
    def cols(layout):
        return [F.col("test_id")] + [
            (to_number(c) if c in layout.scores else F.lit(None).cast("double")).alias(c)
            for c in ALL_SCORES]
    return (tagged_sittings(spark, data_dir, columns=cols)
            .withColumnRenamed("source", "test").select("test_id", "test", *ALL_SCORES))


def _featurize_job(spark: SparkSession, data_dir: str, test: str) -> DataFrame:
    sittings = read_sittings(spark, data_dir, test, required=False)
    if sittings is None:
        return featurize(empty_sittings(spark, test), spec.LAYOUTS[test])
    return featurize(spread(sittings), spec.LAYOUTS[test])


def featurize_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 303 per-sitting features of every A sitting, as a name -> value map."""
    return _featurize_job(spark, data_dir, "A")


def featurize_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 174 per-sitting features of every B sitting, as a name -> value map."""
    return _featurize_job(spark, data_dir, "B")


def raw_sittings_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """A and B sittings stacked by column name; other columns as a name -> raw text map.

    A missing source counts as empty; both missing is an error.
    """
    frames = read_optional_sittings(spark, data_dir)
    names = [c for t in ("A", "B") if t in frames for c in spec.LAYOUTS[t].columns]
    parts = []
    for test, df in frames.items():
        present = set(spec.LAYOUTS[test].columns)
        keys = ", ".join(f"'{n}'" for n in names)
        vals = ", ".join(q(c) if c in present else "CAST(NULL AS STRING)" for c in names)
        parts.append(df.selectExpr("test_id", "primary_key", "age", "test_date",
                                   f"map_from_arrays(array({keys}), array({vals})) AS fields"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scores_or_null(layout: spec.Layout, names) -> list[Column]:
    return [(to_number(c) if c in layout.scores else F.lit(None).cast("double")).alias(c) for c in names]


def risk_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three products of personality-style scores per sitting (NULL if a factor is NULL)."""
    names = sorted({c for pair in spec.RISK_PRODUCTS.values() for c in pair})
    df = tagged_sittings(spark, data_dir, columns=lambda lay: [F.col("test_id"), *_scores_or_null(lay, names)])
    return df.select("test_id", F.col("source").alias("test"),
                     *[(F.col(a) * F.col(b)).alias(o) for o, (a, b) in spec.RISK_PRODUCTS.items()])


def risk_index_columns() -> list[Column]:
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in spec.RISK_INDEX_SCORES), F.lit(0.0))
    return [total.alias("risk_index_sum"),
            (total / F.lit(float(len(spec.RISK_INDEX_SCORES)))).alias("risk_index_mean")]


def risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean (always over sixteen) of the personality-style scores, missing as 0."""
    df = tagged_sittings(spark, data_dir,
                         columns=lambda lay: [F.col("test_id"), *_scores_or_null(lay, spec.RISK_INDEX_SCORES)])
    return df.select("test_id", F.col("source").alias("test"), *risk_index_columns())


# ---- DuckDB reference SQL (tests compare the jobs above with these) ----------


AGE_BAND_DECODE_SQL = (
    f"SELECT test_id, source AS test, age AS age_text, CAST({S.age('age')} AS INTEGER) AS age FROM ("
    + S.sittings_union("test_id, age", "test_id, age") + ")")

TEST_MONTH_DECODE_SQL = (
    "SELECT test_id, source AS test, test_date, "
    "CASE WHEN regexp_full_match(substring(test_date, 1, 4), '" + S.DEC + "') "
    "THEN CAST(trunc(CAST(substring(test_date, 1, 4) AS DOUBLE)) AS INTEGER) END AS year, "
    "CASE WHEN regexp_full_match(substring(test_date, 5), '" + S.DEC + "') "
    "THEN CAST(trunc(CAST(substring(test_date, 5) AS DOUBLE)) AS INTEGER) END AS month, "
    f"{S.frac_year('test_date')} AS year_fraction FROM ("
    + S.sittings_union("test_id, test_date", "test_id, test_date") + ")")


def _list_stats_sql(table: str, layout: spec.Layout, float_type: str = "DOUBLE") -> str:
    cols = ", ".join(layout.lists)
    tok = "string_split(cell, ',')"
    vals = S.values("cell")
    return f"""
    SELECT test_id, list,
      CAST(list_avg(v) AS {float_type}) AS mean, CAST(list_stddev_pop(v) AS {float_type}) AS std,
      CAST(list_min(v) AS {float_type}) AS min, CAST(list_max(v) AS {float_type}) AS max,
      CAST(list_median(v) AS {float_type}) AS median,
      CAST(coalesce(len({tok}), 0) AS INTEGER) AS count,
      CAST(coalesce(len({tok}), 0) - coalesce(len(v), 0) AS INTEGER) AS nan_count,
      CAST(list_stddev_pop(v) / (list_avg(v) + 0.000001) AS {float_type}) AS cv,
      CAST(CASE WHEN cell IS NULL THEN NULL ELSE coalesce(list_sum(v), 0) END AS {float_type}) AS sum,
      CAST(coalesce(len(v), 0) AS INTEGER) AS non_nan_count
    FROM (SELECT test_id, list, cell, {vals} AS v FROM (
      SELECT test_id, list, cell FROM {table} UNPIVOT INCLUDE NULLS (cell FOR list IN ({cols}))))"""


A_LIST_STATS_SQL = _list_stats_sql("a_sittings", spec.A)
B_LIST_STATS_SQL = _list_stats_sql("b_sittings", spec.B)
NARROW_LIST_STATS_SQL = (_list_stats_sql("a_sittings", spec.A, "FLOAT") + " UNION ALL "
                         + _list_stats_sql("b_sittings", spec.B, "FLOAT"))

SCORE_COERCION_SQL = "SELECT test_id, source AS test, " + ", ".join(ALL_SCORES) + " FROM (" + S.sittings_union(
    "test_id, " + ", ".join(f"{S.num(c) if c in spec.A.scores else 'CAST(NULL AS DOUBLE)'} AS {c}" for c in ALL_SCORES),
    "test_id, " + ", ".join(f"{S.num(c) if c in spec.B.scores else 'CAST(NULL AS DOUBLE)'} AS {c}" for c in ALL_SCORES),
) + ")"

RISK_INTERACTIONS_SQL = ("SELECT test_id, test, " + ", ".join(
    f"{a} * {b} AS {o}" for o, (a, b) in spec.RISK_PRODUCTS.items()) + " FROM (" + SCORE_COERCION_SQL + ")")

RISK_INDEX_SQL = ("SELECT test_id, test, s AS risk_index_sum, s / 16.0 AS risk_index_mean FROM (SELECT test_id, test, "
                  + " + ".join(f"coalesce({c}, 0)" for c in spec.RISK_INDEX_SCORES) + " AS s FROM ("
                  + SCORE_COERCION_SQL + "))")

_STRICT = ("CASE WHEN list_bool_and(list_transform(list_filter(string_split({c}, ','), lambda t: trim(t) != ''), "
           "lambda t: regexp_full_match(trim(t), '" + S.DEC + "') OR lower(trim(t)) = 'nan')) IS NOT FALSE "
           "AND {c} IS NOT NULL THEN list_transform(list_filter(string_split({c}, ','), lambda t: trim(t) != ''), "
           "lambda t: CASE WHEN lower(trim(t)) = 'nan' THEN NULL ELSE CAST(trim(t) AS DOUBLE) END) "
           "ELSE CAST([] AS DOUBLE[]) END")


def strict_sql(c: str) -> str:
    return _STRICT.replace("{c}", c)


B_ERROR_RATIOS_SQL = "SELECT test_id, " + ", ".join(
    f"CASE WHEN len({strict_sql(n)}) > 0 THEN len(list_filter({strict_sql(n)}, lambda x: x IN "
    f"({', '.join(str(float(v)) for v in codes)}))) / (len({strict_sql(n)}) + 0.000001) END AS {n}_incorrect_ratio"
    for n, codes in spec.B.error_lists.items()) + " FROM b_sittings"

A4_STROOP_FEATURES_SQL = f"""
SELECT test_id,
  CASE WHEN same THEN list_avg(list_filter(list_transform(list_zip(c, t), lambda e: CASE WHEN e[1] = 2 THEN e[2] END), lambda x: x IS NOT NULL))
     - list_avg(list_filter(list_transform(list_zip(c, t), lambda e: CASE WHEN e[1] = 1 THEN e[2] END), lambda x: x IS NOT NULL)) END AS a4_stroop_delta,
  CASE WHEN same THEN len(list_filter(list_zip(c, r), lambda e: e[1] = 1 AND e[2] = 1)) / (len(list_filter(c, lambda x: x = 1)) + 0.000001) END AS a4_con_accuracy,
  CASE WHEN same THEN len(list_filter(list_zip(c, r), lambda e: e[1] = 2 AND e[2] = 1)) / (len(list_filter(c, lambda x: x = 2)) + 0.000001) END AS a4_incon_accuracy,
  CASE WHEN same THEN len(list_filter(list_zip(c, r), lambda e: e[1] IN (1, 2) AND e[2] = 1)) / (len(c) + 0.000001) END AS a4_total_accuracy
FROM (SELECT test_id, c, r, t, len(c) = len(r) AND len(c) = len(t) AS same FROM (
  SELECT test_id, {strict_sql('a4_1')} AS c, {strict_sql('a4_3')} AS r, {strict_sql('a4_5')} AS t FROM a_sittings))"""

B4_STROOP_FEATURES_SQL = f"""
SELECT test_id,
  CASE WHEN same THEN list_avg(list_filter(list_transform(list_zip(c, t), lambda e: CASE WHEN e[1] IN (3, 4, 5, 6) THEN e[2] END), lambda x: x IS NOT NULL))
     - list_avg(list_filter(list_transform(list_zip(c, t), lambda e: CASE WHEN e[1] IN (1, 2) THEN e[2] END), lambda x: x IS NOT NULL)) END AS b4_stroop_delta,
  CASE WHEN same THEN len(list_filter(c, lambda x: x = 1)) / (len(list_filter(c, lambda x: x IN (1, 2))) + 0.000001) END AS b4_con_accuracy,
  CASE WHEN same THEN len(list_filter(c, lambda x: x IN (3, 5))) / (len(list_filter(c, lambda x: x IN (3, 4, 5, 6))) + 0.000001) END AS b4_incon_accuracy,
  CASE WHEN same THEN len(list_filter(c, lambda x: x IN (1, 3, 5))) / (len(c) + 0.000001) END AS b4_total_accuracy
FROM (SELECT test_id, c, t, len(c) = len(t) AS same FROM (
  SELECT test_id, {strict_sql('b4_1')} AS c, {strict_sql('b4_2')} AS t FROM b_sittings))"""
