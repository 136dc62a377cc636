"""Readers for the input tables.

Sitting tables are always read with every column as text: the raw export keeps
numbers, dates, ages and trial lists as text, and each feature decides how to
read its own cells. Parquet and headed CSV are both accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from .. import spec
from ..functions.text import q

# Largest scan that is spread over the cores before its lists are parsed.
SPREAD_BYTES = 1 << 30

SITTING_TABLES = {"A": "a_sittings", "B": "b_sittings"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def text_schema(layout: spec.Layout) -> T.StructType:
    """All-string schema of one sitting layout, identity columns first."""
    return T.StructType([T.StructField(c, T.StringType(), True)
                         for c in spec.ID_COLUMNS + layout.columns])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV export (one file or a folder of them) with every cell as unchanged text; an empty cell is NULL.

    Quoted cells may hold commas, line breaks and doubled quotes; backslashes mean nothing. A file is
    read by one task, since a line break may belong to a cell: a large export should have several files.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', multiLine=True, lineSep="\n",
                         maxCharsPerColumn=-1, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return raw.select(*[F.when(F.col(q(c)) != "", F.col(q(c))).alias(c) for c in raw.columns])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table by name from ``data_dir``."""
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        table = read_csv_text(spark, path)
        return table.withColumn("label", F.col("label").cast("int")) if "label" in table.columns else table
    return spark.read.parquet(path)


def read_sittings(spark: SparkSession, data_dir: str, test: str, fmt: str = "parquet",
                  required: bool = True) -> DataFrame | None:
    """Read the sittings of one test type with every column as text.

    Columns of the layout that the file lacks are added as NULL text, so the
    rest of the plan sees one fixed schema. With ``required=False`` a missing
    file gives ``None`` instead of an error.
    """
    layout = spec.LAYOUTS[test]
    path = table_path(data_dir, SITTING_TABLES[test], fmt)
    try:
        if fmt == "csv":
            raw = read_csv_text(spark, path)
        else:
            raw = spark.read.parquet(path)
    except AnalysisException as exc:
        if not required and "PATH_NOT_FOUND" in str(exc.getCondition() or exc):
            return None
        raise
    present = set(raw.columns)
    cols = [(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in spec.ID_COLUMNS + layout.columns]
    return raw.select(*cols)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores.

    The list parsing is CPU-heavy, and a small input stored as one row group would
    be parsed by a single task. A scan above ``SPREAD_BYTES`` is never shuffled: its
    file splits give enough tasks.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size <= SPREAD_BYTES and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_optional_sittings(spark: SparkSession, data_dir: str, fmt: str = "parquet"
                           ) -> dict[str, DataFrame]:
    """Sittings of both types; a missing source counts as empty, both missing is an error."""
    found = {}
    for test in ("A", "B"):
        df = read_sittings(spark, data_dir, test, fmt, required=False)
        if df is not None:
            found[test] = df
    if not found:
        raise FileNotFoundError(f"neither sitting table exists under {data_dir}")
    return found


def empty_sittings(spark: SparkSession, test: str) -> DataFrame:
    return spark.createDataFrame([], text_schema(spec.LAYOUTS[test]))


def union_ragged(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; columns a frame lacks are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def tagged_sittings(spark: SparkSession, data_dir: str, columns=None, fmt: str = "parquet",
                    optional: bool = False, spread_input: bool = False) -> DataFrame:
    """All sittings of both types with a ``source`` column ('A' or 'B').

    ``columns`` keeps a projection per type: a callable from the layout to a list
    of columns, applied before the union so each scan reads only what it needs.
    ``spread_input`` spreads a scan with too few splits before the projection
    (for projections that parse trial lists).
    """
    frames = read_optional_sittings(spark, data_dir, fmt) if optional else {
        t: read_sittings(spark, data_dir, t, fmt) for t in ("A", "B")}
    parts = []
    for test, df in frames.items():
        layout = spec.LAYOUTS[test]
        cols = columns(layout) if columns is not None else [F.col(c) for c in df.columns]
        if spread_input:
            df = spread(df)
        parts.append(df.select(F.lit(test).alias("source"), *cols))
    return union_ragged(parts)
