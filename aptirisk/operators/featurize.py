"""Per-sitting features: decoded identity cells, numeric scores, list statistics,
Stroop contrasts and error ratios.

The whole featurisation is a chain of narrow projections over the scan, so it
runs in the scan's stage with no shuffle. Each list is parsed once; its
statistics are derived in later projections from the parsed array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import spec
from ..functions import lists as L
from ..functions.text import date_month, date_year, decode_age, fractional_year, q, to_number, to_number_sql


def identity_columns() -> list[Column]:
    """Raw ids plus the decoded age and month of a sitting row."""
    return [F.col("test_id"), F.col("primary_key"), F.col("test_date"),
            decode_age("age").alias("age"),
            date_year("test_date").alias("test_date_year"),
            date_month("test_date").alias("test_date_month")]


def feature_groups(layout: spec.Layout) -> list[list[list[str]]]:
    """The staged feature groups of one layout: scores, list statistics, contrast, error ratios."""
    groups = [L.passthrough_group([f"{to_number_sql(c)} AS {q(c)}" for c in layout.scores], list(layout.scores))]
    groups.append(L.lists_group(layout.lists))
    groups.append(L.contrast_group(layout.contrast))
    groups += [L.error_ratio_group(n, codes) for n, codes in layout.error_lists.items()]
    return groups


def feature_columns(df: DataFrame, layout: spec.Layout, keep: list[str]) -> DataFrame:
    """Wide per-sitting features of one layout, beside the ``keep`` columns.

    Output columns: ``keep`` then ``layout.feature_names()`` (all doubles except
    the integer list counts). Six narrow projections in the scan stage.
    """
    out = L.run_chain(df, keep, feature_groups(layout))
    return out.selectExpr(*L.keep_sql(keep + layout.feature_names()))


def features_map(names: list[str]) -> Column:
    """A ``map<string,double>`` holding every name, NULL values kept as entries."""
    keys = ", ".join(f"'{n}'" for n in names)
    vals = ", ".join(f"CAST({q(n)} AS DOUBLE)" for n in names)
    return F.expr(f"map_from_arrays(array({keys}), array({vals}))")


def featurize(df: DataFrame, layout: spec.Layout) -> DataFrame:
    """Featurise raw sitting rows of one test type into the seven-column form.

    Columns: test_id, primary_key, test_date (raw), age, test_date_year,
    test_date_month and ``features``, a map of the layout's feature names.
    """
    ided = df.select(*identity_columns(), *layout.columns)
    keep = ["test_id", "primary_key", "test_date", "age", "test_date_year", "test_date_month"]
    wide = feature_columns(ided, layout, keep)
    return wide.select(*keep, features_map(layout.feature_names()).alias("features"))


def wide_sittings(df: DataFrame, layout: spec.Layout, extra_keep: list[str] | None = None) -> DataFrame:
    """Identity columns, history inputs and wide features of one layout.

    Adds ``test_date_numeric`` (fractional year, 0 when unknown) and keeps the
    decoded age; used by the labelled and scoring tables.
    """
    extra_keep = extra_keep or []
    ided = df.select(*[F.col(c) for c in extra_keep], *identity_columns(),
                     fractional_year("test_date").alias("test_date_numeric"), *layout.columns)
    keep = extra_keep + ["test_id", "primary_key", "test_date", "age", "test_date_year",
                         "test_date_month", "test_date_numeric"]
    return feature_columns(ided, layout, keep)


def score_numbers(df: DataFrame, layout: spec.Layout, keep: list[str]) -> DataFrame:
    """The layout's score cells as numbers (unreadable text is NULL)."""
    return df.select(*keep, *[to_number(c).alias(c) for c in layout.scores])
