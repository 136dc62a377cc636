"""Streaming featurisation of arriving sitting files into a Parquet feature store.

Both sitting types are read as file streams with a fixed all-text schema from
their source folder (new files matching the table's name are picked up as they
arrive), featurised with the same expressions as the batch jobs, and appended
to one Parquet table. The file sink's commit log and the checkpoint's source
offsets make the store exactly-once: after a stop and restart every input row
appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec
from ..functions.text import q
from ..operators.featurize import feature_columns, features_map, identity_columns
from ..session import work_path
from ..sources.tables import SITTING_TABLES, text_schema

KEEP_FILES = "36500d"  # age up to which arriving files count
KEEP = ["test_id", "primary_key", "test_date", "age", "test_date_year", "test_date_month"]


def all_feature_names() -> list[str]:
    """The 477 per-sitting feature names of both layouts."""
    return spec.A.feature_names() + spec.B.feature_names()


def sitting_stream(spark: SparkSession, source_dir: str, test: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one sitting type.

    Reads every file in ``source_dir`` named like its table, and the part files of every
    folder named so. No file is too old to be read: late files may carry old times.
    """
    reader = spark.readStream.schema(text_schema(spec.LAYOUTS[test])).option("maxFileAge", KEEP_FILES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir}/{SITTING_TABLES[test]}*.parquet")


def featurise_stream(raw: DataFrame, test: str) -> DataFrame:
    """Featurise a (streaming or batch) frame of one type into the seven-column store form."""
    layout = spec.LAYOUTS[test]
    ided = raw.select(*identity_columns(), *layout.columns)
    wide = feature_columns(ided, layout, KEEP)
    other = [n for n in all_feature_names() if n not in set(layout.feature_names())]
    wide = wide.selectExpr("*", *[f"CAST(NULL AS DOUBLE) AS {q(n)}" for n in other])
    return wide.select(*KEEP, features_map(all_feature_names()).alias("features"))


def run_feature_store(spark: SparkSession, source_dir: str, store_path: str, checkpoint_path: str,
                      max_files: int | None = None) -> None:
    """Process every file that has arrived since the last run, then stop."""
    stream = featurise_stream(sitting_stream(spark, source_dir, "A", max_files), "A").unionByName(
        featurise_stream(sitting_stream(spark, source_dir, "B", max_files), "B"))
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", store_path).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def streaming_featurize(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Featurise the sittings in ``data_dir`` as file streams into a restartable feature store."""
    store = store_path or work_path(spark, "feature_store", key=data_dir)
    run_feature_store(spark, data_dir, f"{store}/table", f"{store}/checkpoint")
    return spark.read.parquet(f"{store}/table")
