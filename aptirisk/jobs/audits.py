"""Data-quality and exploration jobs: table profiles, raw-cell audits, spine
coverage, class density, correlations and a preview.

Each is one or two grouped aggregates; wide per-column results are unpivoted
with ``inline`` inside the task, never collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import spec
from . import sqlparts as S
from ..functions import lists as L
from ..functions.text import DECIMAL_PATTERN, MONTH_PATTERN, decode_age
from ..sources.tables import SITTING_TABLES, read_table, spread, tagged_sittings
from .common import labelled_rows

PROFILED_TABLES = ("a_sittings", "b_sittings", "train_labels", "score_requests", "model_scores", "round_log")


def _missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_one(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, SQL type and missing count (NULL, or NaN in floating columns) per column."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(_missing(f)).alias(f"__m{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col("__rows").alias("row_count"),
                              F.col(f"__m{i}").cast("long").alias("null_count"))
                     for i, f in enumerate(fields)])
    return wide.select(F.inline(rows))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of every input table: type, rows and missing values."""
    parts = [profile_one(read_table(spark, data_dir, t), t) for t in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bad_cell(name: str, layout: spec.Layout) -> Column:
    """True for a non-NULL cell that cannot be read in its column's role."""
    c = F.col(name)
    if name in ("test_id", "primary_key"):
        return F.lit(False)
    if name == "age":
        return decode_age(name).isNull()
    if name == "test_date":
        return ~c.rlike(MONTH_PATTERN)
    if name in layout.scores:
        return ~c.rlike(DECIMAL_PATTERN)
    return F.exists(F.split(c, ",", -1), lambda t: ~t.rlike(DECIMAL_PATTERN))


def raw_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of both sitting tables: rows, NULL cells and unreadable cells."""
    parts = []
    for test, table in SITTING_TABLES.items():
        layout = spec.LAYOUTS[test]
        df = spread(read_table(spark, data_dir, table))
        names = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count_if(F.col(n).isNull()).alias(f"__n{i}") for i, n in enumerate(names)],
                      *[F.count_if(F.col(n).isNotNull() & _bad_cell(n, layout)).alias(f"__b{i}")
                        for i, n in enumerate(names)])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("column_name"),
                                  F.col("__rows").alias("row_count"),
                                  F.col(f"__n{i}").cast("long").alias("null_count"),
                                  F.col(f"__b{i}").cast("long").alias("bad_count"))
                         for i, n in enumerate(names)])
        parts.append(wide.select(F.inline(rows)))
    return parts[0].unionByName(parts[1])


def spine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and request spines checked against the sittings before joining.

    Sittings are first reduced to one row per test_id (counts by type), so the
    spine join is one-to-one and no repeated record fans out.
    """
    sittings = tagged_sittings(spark, data_dir, columns=lambda lay: [F.col("test_id")])
    per_id = sittings.groupBy("test_id").agg(
        F.count(F.lit(1)).alias("__k"),
        F.count_if(F.col("source") == "A").alias("__ka"),
        F.count_if(F.col("source") == "B").alias("__kb"))
    parts = []
    for spine in ("train_labels", "score_requests"):
        s = read_table(spark, data_dir, spine).select("test_id", "test")
        j = s.join(per_id, "test_id", "left")
        mismatch = (((F.col("__ka") > 0) & (F.col("test") != "A")) | ((F.col("__kb") > 0) & (F.col("test") != "B")))
        parts.append(j.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("__k").isNull()).alias("unmatched"),
            F.count_if(F.col("__k") >= 2).alias("fanned_out"),
            F.count_if(F.col("__k").isNotNull() & mismatch).alias("type_mismatch"),
            F.sum(F.coalesce(F.col("__k"), F.lit(1))).alias("joined_rows"),
        ).select(F.lit(spine).alias("spine"), "n_rows", F.col("unmatched").cast("long"),
                 F.col("fanned_out").cast("long"), F.col("type_mismatch").cast("long"),
                 F.col("joined_rows").cast("long")))
    return parts[0].unionByName(parts[1])


def table_preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The first five label rows by sitting id (a per-partition top-k, then a merge)."""
    top = read_table(spark, data_dir, "train_labels").orderBy("test_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy("test_id")).cast("int").alias("rank"),
                      "test_id", "test", "label")


# ---- distributions -----------------------------------------------------------

GRID_POINTS = 200


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of age and the A1-2 list mean, per label.

    Bandwidth by Scott's rule per label; each curve is scaled by its class
    share. Values are first reduced to distinct values with counts, then every
    distinct value adds its weighted kernel to the 200 grid points of its curve.
    """
    rows = labelled_rows(spark, data_dir, columns=lambda lay: [
        F.col("test_id"), decode_age("age").cast("double").alias("age"),
        (L.mean_of_numeric_tokens("a1_2") if "a1_2" in lay.lists else F.lit(None).cast("double")).alias("a1_2_mean")],
        spread_input=True)
    vals = rows.select("label", F.explode(F.array(
        F.struct(F.lit("age").alias("feature"), F.col("age").alias("v")),
        F.struct(F.lit("a1_2_mean").alias("feature"), F.col("a1_2_mean").alias("v")))).alias("__f"))
    vals = vals.select(F.col("__f.feature").alias("feature"), "label", F.col("__f.v").alias("v")) \
        .filter(F.col("v").isNotNull())
    counts = vals.groupBy("feature", "label", "v").agg(F.count(F.lit(1)).alias("k"))
    # One row per (feature, label): bounded, broadcast.
    stats = vals.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"),
        F.max("v").alias("hi"))
    stats = stats.withColumn("n_all", F.sum("n").over(Window.partitionBy("feature")))
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    start = F.col("lo") - 3 * F.col("h")
    step = (F.col("hi") - F.col("lo") + 6 * F.col("h")) / float(GRID_POINTS - 1)
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    j = counts.join(F.broadcast(stats), ["feature", "label"])
    contrib = j.select("feature", "label", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(GRID_POINTS - 1)),
        lambda i: F.col("k") * F.exp(-0.5 * F.pow((start + i * step - F.col("v")) / F.col("h"), 2))
        * inv_sqrt_2pi / (F.col("n_all") * F.col("h")))).alias("grid_index", "c"))
    dens = contrib.groupBy("feature", "label", "grid_index").agg(F.sum("c").alias("density"))
    grid = stats.select("feature", "label", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(GRID_POINTS - 1)), lambda i: start + i * step)).alias("grid_index", "x"))
    return grid.join(dens, ["feature", "label", "grid_index"]).select(
        "feature", "label", F.col("grid_index").cast("int"), "x", "density")


CORRELATION_VARIABLES = (["label", "age"] + [f"{c}_mean" for c in spec.A.time_lists]
                         + ["a1_4_count", "a1_4_nan_count", "a2_4_count", "a2_4_nan_count",
                            "a1_4_non_nan_count"])


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of twelve variables over labelled rows.

    Each pair uses the rows where both are present (``regr_*`` aggregates skip
    the others); NULL for fewer than two rows or a constant side.
    """
    def cols(lay):
        out = [F.col("test_id"), decode_age("age").cast("double").alias("age")]
        for c in spec.A.time_lists:
            out.append((L.mean_of_numeric_tokens(c) if c in lay.lists else F.lit(None).cast("double"))
                       .alias(f"{c}_mean"))
        for c in ("a1_4", "a2_4"):
            arr = L.parse_lenient(c) if c in lay.lists else F.lit(None).cast("array<double>")
            cnt = F.coalesce(F.array_size(arr), F.lit(0))
            valid = F.coalesce(F.array_size(F.array_compact(arr)), F.lit(0))
            a_row = F.lit(lay.test == "A")
            out.append(F.when(a_row, cnt).cast("double").alias(f"{c}_count"))
            out.append(F.when(a_row, cnt - valid).cast("double").alias(f"{c}_nan_count"))
            if c == "a1_4":
                out.append(F.when(a_row, valid).cast("double").alias(f"{c}_non_nan_count"))
        return out

    rows = labelled_rows(spark, data_dir, columns=cols, spread_input=True) \
        .withColumn("label", F.col("label").cast("double"))
    v = CORRELATION_VARIABLES
    # One row per labelled row and unordered pair of variables, then four
    # aggregates per pair: a narrow explode and a small grouped aggregate.
    pairs = ", ".join(f"named_struct('i', {i}, 'j', {j}, 'x', `{v[i]}`, 'y', `{v[j]}`)"
                      for i in range(len(v)) for j in range(i, len(v)))
    long = rows.selectExpr(f"inline(array({pairs}))")
    stats = long.groupBy("i", "j").agg(
        F.expr("regr_count(y, x)").alias("n"), F.expr("regr_sxy(y, x)").alias("sxy"),
        F.expr("regr_sxx(y, x)").alias("sxx"), F.expr("regr_syy(y, x)").alias("syy"))
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    value = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    corr = stats.select("i", "j", F.when(defined, value).alias("corr"))
    both = corr.unionByName(corr.filter(F.col("i") != F.col("j"))
                            .select(F.col("j").alias("i"), F.col("i").alias("j"), "corr"))
    names = F.array(*[F.lit(n) for n in v])
    return both.select(F.element_at(names, F.col("i") + 1).alias("var_x"),
                       F.element_at(names, F.col("j") + 1).alias("var_y"), "corr")


# ---- DuckDB reference SQL (tests compare the jobs above with these) ----------


SPINE_COVERAGE_SQL = " UNION ALL ".join(f"""
SELECT '{sp}' AS spine, count(*) AS n_rows, count(*) FILTER (WHERE k IS NULL) AS unmatched,
  count(*) FILTER (WHERE k >= 2) AS fanned_out,
  count(*) FILTER (WHERE k IS NOT NULL AND ((ka > 0 AND test != 'A') OR (kb > 0 AND test != 'B'))) AS type_mismatch,
  CAST(sum(coalesce(k, 1)) AS BIGINT) AS joined_rows
FROM {sp} s LEFT JOIN (SELECT test_id, count(*) AS k, count(*) FILTER (WHERE source = 'A') AS ka,
  count(*) FILTER (WHERE source = 'B') AS kb FROM ({S.sittings_union('test_id', 'test_id')}) GROUP BY test_id) c
  USING (test_id)""" for sp in ("train_labels", "score_requests"))

TABLE_PREVIEW_SQL = ("SELECT CAST(row_number() OVER (ORDER BY test_id) AS INTEGER) AS rank, test_id, test, label "
                     "FROM (SELECT * FROM train_labels ORDER BY test_id LIMIT 5)")


def _bad_sql(name: str, layout: spec.Layout) -> str:
    if name in ("test_id", "primary_key"):
        return "FALSE"
    if name == "age":
        return f"({S.age(name)}) IS NULL"
    if name == "test_date":
        return f"NOT regexp_full_match({name}, '{S.MONTH}')"
    if name in layout.scores:
        return f"NOT regexp_full_match({name}, '{S.DEC}')"
    return f"list_bool_or(list_transform(string_split({name}, ','), lambda t: NOT regexp_full_match(t, '{S.DEC}')))"


RAW_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{n}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {n} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {n} IS NOT NULL AND {_bad_sql(n, spec.LAYOUTS[t])}) AS bad_count FROM {table}"
    for t, table in SITTING_TABLES.items() for n in spec.ID_COLUMNS + spec.LAYOUTS[t].columns)


def _corr_base() -> str:
    def cols(layout: spec.Layout) -> str:
        out = [f"CAST({S.age('age')} AS DOUBLE) AS age"]
        for c in spec.A.time_lists:
            out.append(f"{S.list_mean(c) if c in layout.lists else 'CAST(NULL AS DOUBLE)'} AS {c}_mean")
        for c in ("a1_4", "a2_4"):
            a = layout.test == "A"
            cnt = f"coalesce(len(string_split({c}, ',')), 0)" if a else "NULL"
            valid = f"coalesce(len({S.values(c)}), 0)" if a else "NULL"
            out.append(f"CAST({cnt} AS DOUBLE) AS {c}_count")
            out.append(f"CAST({cnt} - {valid} AS DOUBLE) AS {c}_nan_count" if a else f"CAST(NULL AS DOUBLE) AS {c}_nan_count")
            if c == "a1_4":
                out.append(f"CAST({valid} AS DOUBLE) AS {c}_non_nan_count")
        return "test_id, " + ", ".join(out)
    return (f"SELECT CAST(l.label AS DOUBLE) AS label, s.* EXCLUDE (test_id, source) FROM train_labels l "
            f"LEFT JOIN ({S.sittings_union(cols(spec.A), cols(spec.B))}) s ON l.test_id = s.test_id")


FEATURE_CORRELATION_SQL = "WITH b AS (" + _corr_base() + ") " + " UNION ALL ".join(
    f"SELECT '{x}' AS var_x, '{y}' AS var_y, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
    f"AND regr_syy({y}, {x}) > 0 THEN {'1.0' if x == y else f'regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))'} END "
    f"AS corr FROM b" for x in CORRELATION_VARIABLES for y in CORRELATION_VARIABLES)
