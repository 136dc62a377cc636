"""Binary files of any layout, written and read by Spark on whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(contents: DataFrame, path: str, ending: bytes) -> None:
    """Write each value of the one binary column as a file of its own, followed by ``ending``.

    Spark's text writer does it, with the ending as line separator: files appear under
    ``path`` only when their task has committed, also after a lost executor.
    """
    text = contents.select(F.col(contents.columns[0]).cast("string").alias("value"))
    (text.write.option("lineSep", ending.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", 1).option("compression", "none").text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row (path, content) per file; an empty file is skipped."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
