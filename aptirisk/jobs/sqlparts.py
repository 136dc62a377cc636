"""Building blocks of the DuckDB reference SQL kept beside each job.

The reference SQL states, independently of Spark, what a job returns; tests
run it in DuckDB over the same tables (registered as views under their table
names) and compare. These helpers only assemble SQL text.
"""

from __future__ import annotations

from .. import spec

DEC = "[+-]?[0-9]+(\\.[0-9]*)?"
MONTH = "[0-9]{4}(0?[1-9]|1[0-2])(\\.0)?"


def num(c: str) -> str:
    """A decimal-number cell as DOUBLE, else NULL."""
    return f"CASE WHEN regexp_full_match({c}, '{DEC}') THEN CAST({c} AS DOUBLE) END"


def age(c: str) -> str:
    d = f"regexp_extract({c}, '^([0-9]+)', 1)"
    return (f"CASE WHEN {d} = '' THEN NULL WHEN contains({c}, 'a') THEN TRY_CAST({d} AS INTEGER) "
            f"WHEN contains({c}, 'b') THEN TRY_CAST({d} AS INTEGER) + 5 END")


def frac_year(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{MONTH}') THEN CAST(substring({c}, 1, 4) AS INTEGER) "
            f"+ CAST(trunc(CAST(substring({c}, 5) AS DOUBLE)) AS INTEGER) / 12.0 ELSE 0.0 END")


def values(c: str) -> str:
    """Numeric tokens of a list cell, in order (lenient parse with bad tokens dropped)."""
    return (f"list_filter(list_transform(string_split({c}, ','), lambda t: {num('t')}), "
            f"lambda x: x IS NOT NULL)")


def list_mean(c: str) -> str:
    return f"list_avg({values(c)})"


def sittings_union(columns_a: str, columns_b: str) -> str:
    """Both sitting tables with a ``source`` column; each side's own projection."""
    return (f"SELECT 'A' AS source, {columns_a} FROM a_sittings "
            f"UNION ALL SELECT 'B' AS source, {columns_b} FROM b_sittings")


def col_or_null(c: str, layout: spec.Layout, expr) -> str:
    return expr(c) if (c in layout.scores or c in layout.lists) else "CAST(NULL AS DOUBLE)"


def history_inputs(layout: spec.Layout) -> str:
    """Per-sitting values the history jobs read (NULL where the layout lacks them)."""
    cols = ["test_id", "primary_key", "test_date", "age AS age_text",
            f"{frac_year('test_date')} AS test_date_numeric", f"CAST({age('age')} AS DOUBLE) AS age"]
    for v in spec.LAG_VALUES[2:]:
        if v.endswith("_mean"):
            src = v[: -len("_mean")]
            cols.append(f"{list_mean(src) if src in layout.lists else 'CAST(NULL AS DOUBLE)'} AS {v}")
        else:
            cols.append(f"{num(v) if v in layout.scores else 'CAST(NULL AS DOUBLE)'} AS {v}")
    return ", ".join(cols)


def labelled_base() -> str:
    """train_labels left-joined to every sitting row with the history inputs."""
    s = sittings_union(history_inputs(spec.A), history_inputs(spec.B))
    return (f"SELECT l.test_id, l.test, l.label, s.* EXCLUDE (test_id, test_date_numeric), "
            f"coalesce(s.test_date_numeric, 0.0) AS test_date_numeric "
            f"FROM train_labels l LEFT JOIN ({s}) s ON l.test_id = s.test_id")


def scored_long() -> str:
    """Distinct score rows joined to labels, one row per usable (row, model) score."""
    parts = []
    for m in spec.MODEL_COLUMNS:
        parts.append(f"SELECT test_id, test, label, '{m}' AS model, "
                     f"CASE WHEN {m} < 0 THEN 0.0 WHEN {m} > 1 THEN 1.0 ELSE {m} END AS p, "
                     f"CAST(label AS DOUBLE) AS y FROM j WHERE {m} IS NOT NULL AND NOT isnan({m})")
    return ("WITH d AS (SELECT DISTINCT test_id, gbm_classifier, gbm_regressor, coarse_classifier FROM model_scores), "
            "j AS (SELECT d.*, l.test, l.label FROM d JOIN train_labels l USING (test_id)) "
            + " UNION ALL ".join(parts))


def metrics_select(groups: str, src: str = "s") -> str:
    """AUC (pair counting, ties half), Brier, ECE and composite per group of ``src``."""
    g = groups
    return f"""
    ranked AS (
      SELECT {g}, p, y, count(*) OVER (PARTITION BY {g}) AS n FROM {src}),
    pairs AS (
      SELECT {g}, sum(CASE WHEN y = 1 THEN neg_below + 0.5 * neg_eq ELSE 0 END) AS num,
             sum(y) AS pos, sum(1 - y) AS neg FROM (
        SELECT {g}, p, y,
          count(*) FILTER (WHERE y = 0) OVER (PARTITION BY {g} ORDER BY p RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          - count(*) FILTER (WHERE y = 0) OVER (PARTITION BY {g}, p) AS neg_below,
          count(*) FILTER (WHERE y = 0) OVER (PARTITION BY {g}, p) AS neg_eq
        FROM {src}) GROUP BY {g}),
    bins AS (
      SELECT {g}, least(floor(p * 15), 14) AS b, count(*) AS nb, avg(p) AS mp, avg(y) AS my,
             sum((p - y) * (p - y)) AS sq FROM {src} GROUP BY {g}, b),
    cal AS (
      SELECT {g}, sum(nb) AS n, sum(sq) / sum(nb) AS brier,
             sum(nb / (tot + 1e-8) * abs(mp - my)) AS ece
      FROM (SELECT *, sum(nb) OVER (PARTITION BY {g}) AS tot FROM bins) GROUP BY {g}),
    res AS (
      SELECT cal.*, CASE WHEN pairs.pos > 0 AND pairs.neg > 0 THEN pairs.num / (pairs.pos * pairs.neg) END AS auc,
             CAST(pairs.pos AS BIGINT) AS positives
      FROM cal JOIN pairs USING ({g}))
    """
