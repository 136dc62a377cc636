"""Plan shape: featurisation stays in the scan stage without Python, and the
segmented history shuffles the rows once."""

from __future__ import annotations

from aptirisk import spec
from aptirisk.operators.featurize import wide_sittings
from aptirisk.operators.history import LagSpec, person_history
from aptirisk.plans.tables import write_wide_table
from aptirisk.sources.tables import read_sittings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_featurize_has_no_shuffle_and_no_python(spark, small_dir):
    plan = _plan(wide_sittings(read_sittings(spark, small_dir, "A"), spec.A))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = read_sittings(spark, small_dir, "A").select("test_id", "a1_2")
    plan = _plan(df)
    assert "ReadSchema: struct<test_id:string,a1_2:string>" in plan


def test_history_shuffles_rows_once(spark):
    rows = [(f"T{i:03x}", f"P{i % 7}", 2020.0 + (i % 5), float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "test_id string, primary_key string, test_date_numeric double, v double")
    plan = _plan(person_history(df, [LagSpec(values=("v",))]).select("test_id", "prev_v"))
    # the segment table is pre-aggregated before its shuffle
    assert "partial_max" in plan
    # rows by segment; partial segments by segment; segments by person; segments back by segment
    assert plan.count("Exchange hashpartitioning(primary_key") == 4
    assert "Python" not in plan


def test_only_sittings_of_the_spine_are_featurised(spark, tmp_path):
    # Sittings made up for this test; T1 was exported twice, T4 has no sitting.
    rows = [("T1", "K1", "202001", "1,2"), ("T1", "K1", "202001", "1,3"), ("T2", "K1", "201901", "5"), ("T3", None, None, None)]
    spark.createDataFrame(rows, "test_id string, primary_key string, test_date string, a1_2 string").write.parquet(f"{tmp_path}/a_sittings.parquet")
    spark.createDataFrame([("T1", "A"), ("T3", "A"), ("T4", "B")], "test_id string, test string").write.parquet(f"{tmp_path}/score_requests.parquet")
    table = write_wide_table(spark, str(tmp_path), "score_requests", f"{tmp_path}/table")
    featurised = spark.read.parquet(f"{table}__stage/features_A").select("test_id").collect()
    assert sorted(r.test_id for r in featurised) == ["T1", "T1", "T3"]
    wide = spark.read.parquet(table).select("test_id", "a1_2_sum").collect()
    assert sorted((r.test_id, r.a1_2_sum or 0) for r in wide) == [("T1", 3), ("T1", 4), ("T3", 0), ("T4", 0)]
