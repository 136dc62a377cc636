"""Import of headed CSV exports into the tables that every job reads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import q
from .sinks import write_parquet
from .tables import SITTING_TABLES, empty_sittings, read_table, table_path

EXPORTS = (*SITTING_TABLES.values(), "train_labels", "score_requests")


def import_csv(spark: SparkSession, export_dir: str, output_dir: str) -> str:
    """Save each export ``<table>.csv`` of ``export_dir`` as ``<table>.parquet``, replacing an earlier copy.

    Every cell stays text as it was exported (the label becomes an integer), so ``output_dir``
    can be given to any job as its data folder. A missing sittings export counts as empty.
    """
    for name in EXPORTS:
        try:
            table = read_table(spark, export_dir, name, "csv")
        except AnalysisException as error:
            if name not in SITTING_TABLES.values() or "PATH_NOT_FOUND" not in str(error.getCondition() or error):
                raise
            table = empty_sittings(spark, next(t for t, n in SITTING_TABLES.items() if n == name))
        write_parquet(table, table_path(output_dir, name))
    return output_dir


def imported_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells of the imported tables: source, test_id and a map from column name to text."""
    parts = []
    for name in EXPORTS:
        table = read_table(spark, data_dir, name)
        cells = [x for c in table.columns if c != "test_id" for x in (F.lit(c), F.col(q(c)).cast("string"))]
        parts.append(table.select(F.lit(name).alias("source"), "test_id", F.create_map(*cells).alias("fields")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out
