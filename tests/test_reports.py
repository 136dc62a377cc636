"""Segment and drift reports against direct calculations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from aptirisk.jobs import audits, evaluation, history
from aptirisk.operators import metrics
from aptirisk.operators.blend import expand_candidates, random_weight_candidates


def test_segments_cover_every_person(spark, odd_dir):
    rows = Counter(r.primary_key for r in history.lag_features(spark, odd_dir).collect() if r.primary_key is not None)
    got = {r.primary_key: r for r in history.segment_skew_report(spark, odd_dir).collect()}
    assert {k: r.n_rows for k, r in got.items()} == rows
    assert all(r.n_rows <= r.largest_segment * r.segments and r.largest_segment <= r.n_rows - r.segments + 1 for r in got.values())


def test_drift_counts_each_month_once(spark, odd_dir):
    got = {r.test_month: r for r in evaluation.score_drift_by_month(spark, odd_dir).collect()}
    months = defaultdict(set)
    for name in ("a_sittings", "b_sittings"):
        for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").select("test_id", "test_date").collect():
            if m := re.fullmatch(r"(\d{4})(\d{1,2})(\.0)?", r.test_date or ""):
                if 1 <= int(m[2]) <= 12:
                    months[r.test_id].add(int(m[1]) * 100 + int(m[2]))
    labels = defaultdict(list)
    for r in evaluation.labelled_scores(spark, odd_dir).collect():
        if all(r[m] is not None and r[m] == r[m] for m in evaluation.MODELS):
            for month in months[r.test_id] or {None}:
                labels[month].append(r.label)
    assert {k: r.n for k, r in got.items()} == {k: len(v) for k, v in labels.items()}
    assert all(r.positive_rate == pytest.approx(sum(labels[k]) / len(labels[k])) and 0 <= r.mean_score <= 1 for k, r in got.items())


def test_stratified_split_takes_a_fifth_of_each_label(spark, odd_dir):
    rows = history.stratified_split(spark, odd_dir).collect()
    labels = [(r.test_id, r.label) for r in spark.read.parquet(f"{odd_dir}/train_labels.parquet").select("test_id", "label").collect()]
    assert sorted((r.test_id, r.label) for r in rows) == sorted(labels)
    for label, n in Counter(label for _, label in labels).items():
        assert abs(sum(r.label == label and r.split == "validation" for r in rows) - 0.2 * n) <= 1


def test_unseen_test_types_get_the_category_count(spark, tmp_path):
    spark.createDataFrame([("T1", "B", 0), ("T2", "A", 1), ("T3", "a", 0)], "test_id string, test string, label int").write.parquet(f"{tmp_path}/train_labels.parquet")
    spark.createDataFrame([("T4", "A "), ("T5", "a")], "test_id string, test string").write.parquet(f"{tmp_path}/score_requests.parquet")
    got = {r.test_id: (r.origin, r.test_index) for r in history.test_type_encoding(spark, str(tmp_path)).collect()}
    assert got == {"T1": ("train", 1.0), "T2": ("train", 0.0), "T3": ("train", 2.0), "T4": ("request", 3.0), "T5": ("request", 2.0)}


def test_table_profile_counts_missing_cells(spark, odd_dir):
    got = {(r.table_name, r.column_name): r for r in audits.table_profile(spark, odd_dir).collect()}
    for table in ("model_scores", "train_labels"):
        frame = pq.read_table(f"{odd_dir}/{table}.parquet")
        for name in frame.column_names:
            missing = sum(v is None or v != v for v in frame[name].to_pylist())
            assert (got[table, name].row_count, got[table, name].null_count) == (len(frame), missing)
    assert got["model_scores", "scored_at"].data_type == "timestamp_ntz" and got["train_labels", "label"].data_type == "int"


def test_cutoffs_count_what_they_flag(spark):
    rows = [(0.02, 0), (0.05, 1), (0.05, 0), (0.3, 1), (1.0, 0), (0.0, 0), (0.0499999999, 0)]
    got = evaluation.cutoff_table(spark.createDataFrame(rows, "score double, label int")).collect()
    assert sorted(r.cutoff_permille for r in got) == list(range(1001))
    for r in got:
        flagged = [label for score, label in rows if round(score, 9) >= r.cutoff_permille / 1000]
        assert tuple(r)[1:] == (len(flagged), sum(flagged), sum(flagged) / 2, sum(flagged) / len(flagged))
    none = evaluation.cutoff_table(spark.createDataFrame([(0.5, 0)], "score double, label int")).where("cutoff_permille in (500, 501)").collect()
    assert {tuple(r) for r in none} == {(500, 1, 0, None, 0.0), (501, 0, 0, None, None)}


def test_cutoffs_of_stored_scores(spark, odd_dir):
    got = evaluation.risk_cutoffs(spark, odd_dir).orderBy("cutoff_permille").collect()
    assert got[0].flagged == evaluation._final_scores(spark, odd_dir).count() > 0
    assert all(a.flagged >= b.flagged and a.caught >= b.caught for a, b in zip(got, got[1:]))


def test_blend_search_finds_the_winner_of_the_full_search(spark, odd_dir):
    rng = np.random.default_rng(7)
    scores = rng.beta(1, 12, (4000, 3))
    labels = (rng.random(4000) < scores @ [0.6, 0.3, 0.1] * 2).astype(float)
    made = spark.createDataFrame([(float(y), *map(float, s)) for y, s in zip(labels, scores)], ["y", *evaluation.MODELS])
    for rows in (made, evaluation._complete_rows(spark, odd_dir)):
        candidates = random_weight_candidates(70, 42)
        full = {r.candidate: r.composite for r in metrics.evaluate(expand_candidates(rows, candidates), ["candidate"]).collect()}
        bounds = {k: (low, high) for k, low, high in evaluation.composite_bounds(rows, candidates)}
        assert all(bounds[k][0] - 1e-9 <= full[k] <= bounds[k][1] + 1e-9 for k in full)
        best, scored = evaluation.search_blend_weights(rows)
        assert best["candidate"] == min(full, key=lambda k: (full[k], k)) and best["composite"] == pytest.approx(full[best["candidate"]])
    assert evaluation.search_blend_weights(made)[1].count() < 35


def test_final_scores_join_the_labels_once(spark, odd_dir):
    plan = evaluation._final_scores(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Scan ExistingRDD" in plan
