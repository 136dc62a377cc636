"""Edge cases of the text and list functions, on rows built here."""

from __future__ import annotations

import pytest

from aptirisk import spec
from aptirisk.functions import lists as L
from aptirisk.functions.text import date_month, date_year, decode_age, fractional_year

EPS = 1e-6


def test_decode_age(spark):
    rows = [("60a", 60), ("40b", 45), ("40ab", 40), ("40", None), ("40A", None), ("a40", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "age string")
    got = [r[0] for r in df.select(decode_age("age")).collect()]
    assert got == [r[1] for r in rows]


def test_month_decode(spark):
    rows = [("202106", 2021, 6, 2021.5), ("202112", 2021, 12, 2022.0), ("202213", 2022, 13, 0.0),
            (None, None, None, 0.0), ("20215", 2021, 5, 2021 + 5 / 12), ("202105.0", 2021, 5, 2021 + 5 / 12)]
    df = spark.createDataFrame([(r[0],) for r in rows], "d string")
    got = df.select(date_year("d"), date_month("d"), fractional_year("d")).collect()
    for r, g in zip(rows, got):
        assert (g[0], g[1]) == (r[1], r[2])
        assert g[2] == pytest.approx(r[3])


def test_list_parsers(spark):
    cells = ["1,,2,", "1,x,2", "1,nan,2", "1d,2", None, "-"]
    lenient = [[1.0, None, 2.0, None], [1.0, None, 2.0], [1.0, None, 2.0], [None, 2.0], None, [None]]
    strict = [[1.0, 2.0], [], [1.0, None, 2.0], [], [], []]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(L.parse_lenient("c"), L.parse_strict("c")).collect()
    assert [g[0] for g in got] == lenient
    assert [g[1] for g in got] == strict


def test_list_statistics(spark):
    df = spark.createDataFrame([("4,x,1,,2,9",), ("7",), ("x,y",), (None,)], "c string")
    got = [r.asDict() for r in L.list_stats(df, ["c"]).collect()]
    first = got[0]
    assert first["c_mean"] == pytest.approx(4) and first["c_std"] == pytest.approx(3.082207, abs=1e-6)
    assert (first["c_min"], first["c_max"], first["c_median"]) == (1, 9, 3)
    assert (first["c_count"], first["c_nan_count"], first["c_non_nan_count"]) == (6, 2, 4)
    assert first["c_cv"] == pytest.approx(0.770552, abs=1e-6) and first["c_sum"] == 16
    assert got[1]["c_std"] == 0 and got[1]["c_cv"] == 0 and got[1]["c_median"] == 7
    assert got[2]["c_mean"] is None and got[2]["c_sum"] == 0 and got[2]["c_count"] == 2
    assert got[3]["c_sum"] is None and got[3]["c_count"] == 0 and got[3]["c_non_nan_count"] == 0
    for r in got:
        assert r["c_count"] == r["c_nan_count"] + r["c_non_nan_count"]


def test_contrasts_and_error_ratios(spark):
    a4 = spark.createDataFrame(
        [("1,2,1,2", "1,1,2,1", "400,600,500,800"), ("1,1", "1,2", "400,500"), ("1,2", "1", "400,600"),
         (None, None, None)], "a4_1 string, a4_3 string, a4_5 string")
    got = L.run_chain(a4, [], [L.contrast_group(spec.A.contrast)]).collect()
    assert got[0][0] == 250
    assert got[0][1:] == pytest.approx((1 / (2 + EPS), 2 / (2 + EPS), 3 / (4 + EPS)))
    assert got[1][0] is None and got[1][1:] == pytest.approx((1 / (2 + EPS), 0, 1 / (2 + EPS)))
    assert got[2] == (None, None, None, None)
    assert got[3] == (None, 0, 0, 0)
    b = spark.createDataFrame([("1,2,3,4,5,6", "1,2,3,4,5,6", "1,2,3,4", "1,2,3,4")],
                              "b4_1 string, b4_2 string, b1_3 string, b6 string")
    got = L.run_chain(b, [], [L.contrast_group(spec.B.contrast), L.error_ratio_group("b1_3", (2, 4)),
                              L.error_ratio_group("b6", (2,))]).first()
    assert got == pytest.approx((3, 1 / (2 + EPS), 2 / (4 + EPS), 3 / (6 + EPS), 2 / (4 + EPS), 1 / (4 + EPS)))


def test_lists_of_a_row_are_summarised_together(spark):
    """More lists add columns, not more array expressions, and odd cells leave those beside them alone."""
    # Cells made up for this test.
    df = spark.createDataFrame([("1,,3,", "1,x,+2.5", ".5,2.,1.2.3", None)], "a string, b string, c string, d string")
    plans = [L.list_stats(df, names)._jdf.queryExecution().optimizedPlan().toString() for names in (["a"], ["a", "b"])]
    assert plans[0].count("aggregate(") == plans[1].count("aggregate(") > 0
    row = L.list_stats(df, ["a", "b", "c", "d"]).first()
    assert [row[f"{n}_count"] for n in "abcd"] == [4, 3, 3, 0]
    assert [row[f"{n}_non_nan_count"] for n in "abcd"] == [2, 2, 1, 0]
    assert [row[f"{n}_sum"] for n in "abcd"] == [4.0, 3.5, 2.0, None]
    assert [row[f"{n}_median"] for n in "abcd"] == [2.0, 1.75, 2.0, None]
