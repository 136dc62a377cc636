"""Cleaning repeated sittings moves keys between tasks, not the wide records."""

from __future__ import annotations

from aptirisk.plans import cleaning


def test_records_stay_in_place(spark, tmp_path, monkeypatch):
    # Made-up sittings: T1 once, T2 twice the same, T3 with two ages, one of them repeated, T4 in both tables.
    a = [("T1", "30a"), ("T2", None), ("T2", None), ("T3", "30a"), ("T3", "30b"), ("T3", "30b"), ("T4", "")]
    spark.createDataFrame(a, "test_id string, age string").write.parquet(f"{tmp_path}/a_sittings.parquet")
    spark.createDataFrame([("T4", "")], "test_id string, age string").write.parquet(f"{tmp_path}/b_sittings.parquet")
    write, plans = cleaning.write_parquet, []

    def watched(df, path):
        if {"record", "age"} & set(df.columns):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    monkeypatch.setattr(cleaning, "write_parquet", watched)
    verdicts = cleaning.split_sittings(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted(map(tuple, verdicts)) == [("T1", 1, 1, "kept"), ("T2", 2, 1, "kept"), ("T3", 3, 2, "quarantined"), ("T4", 2, 2, "quarantined")]
    found = {name: sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/{name}.parquet").collect()))
             for name in ("a_sittings", "quarantined_a_sittings", "b_sittings", "quarantined_b_sittings")}
    assert found == {"a_sittings": [("T1", "30a"), ("T2", None)], "quarantined_a_sittings": [("T3", "30a"), ("T3", "30b"), ("T4", "")],
                     "b_sittings": [], "quarantined_b_sittings": [("T4", "")]}
    assert len(plans) == 6 and not any("hashpartitioning" in plan for plan in plans)
