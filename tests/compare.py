"""Row-multiset comparison of a Spark result with a DuckDB result, doubles with tolerance."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def same_rows(spark_rows, duck_rows, tol: float = 1e-6) -> tuple[bool, str]:
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=tol, abs_tol=tol):
                    return False, f"{ra} != {rb}"
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=tol, abs_tol=tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def compare_job(spark, job, sql: str, data_dir: str, duck) -> None:
    df = job(spark, data_dir)
    cols = df.columns
    rel = duck.sql(sql)
    dcols = rel.columns
    assert set(cols) <= set(dcols), f"columns {cols} vs {dcols}"
    idx = [dcols.index(c) for c in cols]
    drows = [tuple(r[i] for i in idx) for r in rel.fetchall()]
    ok, msg = same_rows(df.collect(), drows)
    assert ok, msg
