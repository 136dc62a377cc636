"""One record per sitting: repeated exports are reduced, contradictory ones set apart."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.sinks import write_parquet
from ..sources.tables import SITTING_TABLES, read_table, table_path


def _numbered_records(table: DataFrame) -> DataFrame:
    """Every row as a struct, with a number of its own and a digest that only equal rows share; NULL equals NULL, and text is compared exactly."""
    # JSON names the columns that have a value, so its hash tells NULL from empty text.
    record = F.struct(*table.columns)
    return table.select("test_id", F.monotonically_increasing_id().alias("number"), F.unhex(F.sha2(F.to_json(record), 256)).alias("version"), record.alias("record"))


def split_sittings(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the sittings with one record to ``output_dir`` and the others' records to tables of their own.

    A sitting is kept if all its records, in both tables, are the same. ``output_dir`` gets a_sittings and
    b_sittings, once each and with all columns, and the different records of all other sittings as
    quarantined_a_sittings and quarantined_b_sittings. Returns one row per sitting: test_id, copies, versions, status.
    """
    stage = f"{output_dir}/records"

    def stored(table: DataFrame, name: str) -> DataFrame:
        write_parquet(table, f"{stage}/{name}")
        return spark.read.parquet(f"{stage}/{name}")

    records, versions = {}, {}
    for name in SITTING_TABLES.values():
        records[name] = stored(_numbered_records(read_table(spark, data_dir, name)), name)
        versions[name] = stored(records[name].groupBy("test_id", "version").agg(
            F.min("number").alias("first"), F.count(F.lit(1)).alias("copies")), f"versions_{name}")
    every = functools.reduce(DataFrame.unionAll, [v.select("test_id", "copies") for v in versions.values()])
    verdicts = every.groupBy("test_id").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
    verdicts = stored(verdicts.withColumn("status", F.when(F.col("versions") == 1, "kept").otherwise("quarantined")), "verdicts")
    several = stored(verdicts.where("versions > 1").select("test_id"), "several")
    for name, own in records.items():
        # The rows that are not kept are found by their digests and stored as numbers. They are few, as a rule,
        # so that Spark can broadcast them and the wide records stay in place.
        repeated = versions[name].where("copies > 1").select("version", "first")
        copies = own.select("number", "version").join(repeated, "version").where("number > first")
        apart = versions[name].join(several, "test_id", "left_semi")
        left_out = stored(copies.select("number", F.lit(False).alias("apart")).unionAll(
            apart.select("first", F.lit(True))), f"left_out_{name}")
        write_parquet(own.join(left_out, "number", "left_anti").select("record.*"), table_path(output_dir, name))
        write_parquet(own.join(left_out.where("apart"), "number", "left_semi").select("record.*"), table_path(output_dir, f"quarantined_{name}"))
    return verdicts


def clean_sittings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reduce repeated sitting exports to one record each and report what became of every sitting."""
    return split_sittings(spark, data_dir, output_dir or work_path(spark, "clean_sittings", key=data_dir))
