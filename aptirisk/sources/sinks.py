"""Writers: Parquet tables and the ``test_id,label`` submission CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet, replacing an earlier copy at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_predictions_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``test_id,label`` as headed CSV, replacing an earlier copy.

    A single output file is opt-in: it funnels the whole result through one
    task, which only suits small submissions.
    """
    out = df.select("test_id", "label")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)
    return path
