"""Saved tables and models follow their input files, and a bundle scores by its own feature names."""

from __future__ import annotations

import math
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from aptirisk.functions import lists
from aptirisk.jobs import audits, features
from aptirisk.models import boosting as B
from aptirisk.plans import tables
from aptirisk.session import input_key, path_exists
from aptirisk.streaming.featurize_stream import run_feature_store

NAMES = ("a_sittings", "b_sittings", "train_labels", "score_requests")


@pytest.fixture
def own_copy(small_dir, tmp_path):
    for name in NAMES:
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_new_input_files_give_a_new_table(spark, own_copy):
    before = tables.load_or_build_wide_table(spark, own_copy).count()
    key = input_key(spark, own_copy)
    fewer = spark.read.parquet(f"{own_copy}/train_labels.parquet").limit(20).toPandas()
    fewer.to_parquet(f"{own_copy}/train_labels.parquet")
    assert input_key(spark, own_copy) != key
    after = tables.load_or_build_wide_table(spark, own_copy)
    assert after.select("test_id").distinct().count() == 20 < before


def test_features_need_only_their_own_table(spark, own_copy, tmp_path):
    assert features.featurize_a(spark, f"{own_copy}/nothing").count() == 0
    only_b = tmp_path / "only_b"
    only_b.mkdir()
    shutil.copyfile(f"{own_copy}/b_sittings.parquet", f"{only_b}/b_sittings.parquet")
    assert features.featurize_a(spark, str(only_b)).count() == 0 < features.featurize_b(spark, str(only_b)).count()


def test_vector_follows_the_given_names(spark):
    indexer = B.fit_test_indexer(spark.createDataFrame([("A",), ("B",)], "test string"))
    rows = spark.createDataFrame([("B", 4.0, 9.0, None)], "test string, age double, extra double, a6_1 double")
    got = B.assemble(rows, {"age": -1.0, "gone": -2.0, "a6_1": -3.0}, indexer, names=["a6_1", "age", "gone"]).first()
    assert got.features.toArray().tolist() == [1.0, -3.0, 4.0, -2.0]


def test_missing_lists_count_zero_without_ansi_mode(spark):
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        row = lists.list_stats(spark.createDataFrame([(None,)], "a1_4 string"), ["a1_4"]).first()
        assert (row.a1_4_count, row.a1_4_nan_count, row.a1_4_non_nan_count) == (0, 0, 0)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_paths_are_looked_up_in_the_file_system(spark, tmp_path):
    assert path_exists(spark, f"file://{tmp_path}") and not path_exists(spark, f"{tmp_path}/none")


def test_density_equals_direct_calculation(spark, small_dir):
    got = {(r.feature, r.label, r.grid_index): (r.x, r.density) for r in audits.class_density(spark, small_dir).collect()}
    sittings = features.age_band_decode(spark, small_dir).select("test_id", "age")
    rows = spark.read.parquet(f"{small_dir}/train_labels.parquet").join(sittings, "test_id", "left").where("age is not null").select("label", "age").toPandas()
    sizes = rows.groupby("label").size()
    assert len(sizes) == 2 and sizes[0] != sizes[1]
    for label, values in rows.groupby("label")["age"]:
        values, n = values.to_numpy(float), len(values)
        h = values.std(ddof=1) * n ** -0.2
        grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
        for k in (0, 60, 100, 199):
            density = n / len(rows) * np.exp(-0.5 * ((grid[k] - values) / h) ** 2).sum() / math.sqrt(2 * math.pi) / (n * h)
            assert got["age", label, k] == (pytest.approx(grid[k]), pytest.approx(density))


def test_stream_reads_old_files_and_folders_of_part_files(spark, small_dir, tmp_path):
    source, store = f"{tmp_path}/in", f"{tmp_path}/store"
    spark.read.parquet(f"{small_dir}/a_sittings.parquet").repartition(3).write.parquet(f"{source}/a_sittings.parquet")
    shutil.copyfile(f"{small_dir}/b_sittings.parquet", f"{source}/b_sittings.parquet")
    run_feature_store(spark, source, f"{store}/table", f"{store}/checkpoint")
    first = spark.read.parquet(f"{store}/table").count()
    assert first == sum(spark.read.parquet(f"{small_dir}/{t}.parquet").count() for t in NAMES[:2])
    late = f"{source}/b_sittings_late.parquet"
    shutil.copyfile(f"{small_dir}/b_sittings.parquet", late)
    os.utime(late, (1_500_000_000, 1_500_000_000))
    run_feature_store(spark, source, f"{store}/table", f"{store}/checkpoint")
    assert spark.read.parquet(f"{store}/table").count() == first + spark.read.parquet(late).agg(F.count("*")).first()[0]
