"""Every job that has reference SQL beside it returns the same rows as DuckDB
running that SQL over the same tables (the small scale and the odd tables with
NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from aptirisk.jobs import audits, evaluation, features, history, known_history, training_log

from .compare import compare_job
from .conftest import duck_for

JOBS = [
    (features, "age_band_decode"), (features, "test_month_decode"), (features, "a_list_stats"),
    (features, "b_list_stats"), (features, "narrow_list_stats"), (features, "score_coercion"),
    (features, "risk_interactions"), (features, "risk_index"), (features, "b_error_ratios"),
    (features, "a4_stroop_features"), (features, "b4_stroop_features"),
    (history, "attach_features"), (history, "lag_features"), (history, "test_gap"), (history, "delta_features"),
    (history, "person_profile"), (history, "attach_profile"), (history, "reaction_time_change"),
    (history, "class_counts"), (history, "time_split"), (history, "split_label_counts"), (history, "sort_history"),
    (audits, "spine_coverage"), (audits, "table_preview"), (audits, "raw_value_audit"),
    (audits, "feature_correlation"),
    (evaluation, "roc_auc"), (evaluation, "brier_score"), (evaluation, "rmse"), (evaluation, "log_loss"),
    (evaluation, "calibration_error"), (evaluation, "composite_score"), (evaluation, "metrics_by_test_type"),
    (evaluation, "reliability_bins"), (evaluation, "clip_probability"), (evaluation, "blend_mean"),
    (evaluation, "blend_weighted"), (evaluation, "prediction_audit"), (evaluation, "model_report"),
    (evaluation, "blend_candidates_score"),
    (training_log, "training_time_summary"), (training_log, "training_log_report"),
    (training_log, "early_stopping"), (known_history, "known_history"),
]


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, small_dir, odd_dir):
    path = small_dir if request.param == "small" else odd_dir
    return path, duck_for(path)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, data, module, name):
    path, duck = data
    compare_job(spark, getattr(module, name), getattr(module, name.upper() + "_SQL"), path, duck)
