"""Intermediate tables in the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aptirisk.session import work_path

_tables: list[str] = []  # folders of tables that this process has stored and not deleted, oldest first


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return work_path(spark, name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor lose it with an executor."""
    path = new_folder(df.sparkSession, name)
    _tables.append(path)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def only_last_kept(spark: SparkSession) -> Iterator[None]:
    """At the end, delete the tables stored inside, but for the last one; nothing else may still read them."""
    before = len(_tables)
    yield
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for table in _tables[before:-1]:
        path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path(table), True)
    del _tables[before:-1]
