"""Shared inputs of the named jobs: sitting projections and the labelled spine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..functions.lists import mean_of_numeric_tokens
from ..functions.text import decode_age, fractional_year, to_number
from ..sources.tables import read_table, tagged_sittings


def null_double(name: str) -> Column:
    return F.lit(None).cast("double").alias(name)


def history_inputs(layout: spec.Layout) -> list[Column]:
    """Sitting columns that the history features read, NULL where the layout lacks them."""
    cols = [F.col("test_id"), F.col("primary_key"), F.col("test_date"), F.col("age").alias("age_text"),
            fractional_year("test_date").alias("test_date_numeric"),
            decode_age("age").cast("double").alias("age")]
    for v in spec.LAG_VALUES[2:]:
        if v.endswith("_mean"):
            src = v[: -len("_mean")]
            cols.append(mean_of_numeric_tokens(src).alias(v) if src in layout.lists else null_double(v))
        else:
            cols.append(to_number(v).alias(v) if v in layout.scores else null_double(v))
    return cols


def labelled_rows(spark: SparkSession, data_dir: str, columns, spine: str = "train_labels",
                  spine_cols=("test_id", "test", "label"), spread_input: bool = False) -> DataFrame:
    """The spine left-joined on test_id to every sitting row of both types.

    Repeated sitting rows fan out; a spine row without a sitting keeps one row
    with NULL sitting columns and ``source`` NULL. ``columns`` projects each
    sitting type before the union, so the scans read only what the job needs.
    """
    labels = read_table(spark, data_dir, spine).select(*spine_cols)
    sittings = tagged_sittings(spark, data_dir, columns=columns, spread_input=spread_input)
    rows = labels.join(sittings, on="test_id", how="left")
    if "test_date_numeric" in rows.columns:
        # An unmatched spine row has no test month: its date is unknown (0), like a bad month.
        rows = rows.withColumn("test_date_numeric", F.coalesce(F.col("test_date_numeric"), F.lit(0.0)))
    return rows
