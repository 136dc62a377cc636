"""The segmented person-history operator equals a brute-force previous-row
lookup, including a person holding a third of the rows, NULL persons, ties
and repeated rows (rows built here)."""

from __future__ import annotations

import random

import pytest

from aptirisk.operators.history import LagSpec, history_order_sequence, person_history
from pyspark.sql import functions as F


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        r = rnd.random()
        pk = "HOT" if r < 0.34 else (None if r < 0.38 else f"P{rnd.randint(0, 60)}")
        date = rnd.choice([0.0, 2020.5, 2020.5, 2021.0, 2022.25, 2023.0])
        tid = f"T{rnd.randint(0, 4095):03x}{i % 7}"
        v = rnd.choice([None, 1.0, 2.0, 3.0])
        out.append((tid, pk, date, v, rnd.choice(["A", "B"]), rnd.choice([None, 40.0, 45.0])))
    out += out[:30]  # repeated rows
    return out


def _brute(rows):
    def k(r):
        return (r[2], r[0], (r[3] is not None, r[3] or 0))
    by = {}
    for r in rows:
        if r[1] is not None:
            by.setdefault(r[1], []).append(r)
    res = []
    for pk, rs in by.items():
        rs = sorted(rs, key=k)
        prev = None
        for r in rs:
            res.append((r[0], pk, prev[2] if prev else None, prev[3] if prev else None))
            prev = r
    res += [(r[0], None, None, None) for r in rows if r[1] is None]
    return sorted(res, key=str)


@pytest.mark.parametrize("prefix_len", [1, 2, 4])
def test_segmented_lag_matches_brute_force(spark, prefix_len):
    rows = _rows()
    df = spark.createDataFrame(rows, "test_id string, primary_key string, test_date_numeric double, v double, "
                                     "test string, age double")
    out = person_history(df, [LagSpec(values=("test_date_numeric", "v"), order=("v",))], prefix_len=prefix_len)
    got = sorted(((r.test_id, r.primary_key, r.prev_test_date_numeric, r.prev_v) for r in out.collect()), key=str)
    assert got == _brute(rows)


def test_profile_is_per_person(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "test_id string, primary_key string, test_date_numeric double, v double, "
                                     "test string, age double")
    out = person_history(df, [], profile=True).collect()
    by = {}
    for r in rows:
        if r[1] is not None:
            by.setdefault(r[1], []).append(r)
    for r in out:
        if r.primary_key is None:
            assert r.pk_test_count is None
            continue
        rs = by[r.primary_key]
        known = [x[2] for x in rs if x[2] > 0]
        ages = [x[5] for x in rs if x[5] is not None]
        assert r.pk_test_count == len(rs)
        assert r.pk_first_test_date == (min(known) if known else None)
        assert r.pk_last_test_date == (max(known) if known else None)
        assert r.pk_a_test_count + r.pk_b_test_count == r.pk_test_count
        assert r.pk_mean_age == (pytest.approx(sum(ages) / len(ages)) if ages else None)


def test_order_sequence_has_no_gaps(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "test_id string, primary_key string, test_date_numeric double, v double, "
                                     "test string, age double").repartition(5)
    order = [F.col("primary_key").asc_nulls_last(), F.col("test_date_numeric"), F.col("test_id")]
    out = history_order_sequence(df, order).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(1, len(rows) + 1))
    keys = [((r.primary_key is None), r.primary_key or "", r.test_date_numeric, r.test_id) for r in out]
    assert keys == sorted(keys)
