"""CSV exports and repeated records: every cell survives, every sitting is accounted for."""

from __future__ import annotations

import csv
from collections import Counter, defaultdict

from aptirisk import spec
from aptirisk.plans import tables
from aptirisk.plans.cleaning import split_sittings
from aptirisk.sources.imports import EXPORTS, import_csv, imported_cells
from aptirisk.sources.tables import read_sittings, text_schema

# Made-up cells that are hard to carry through a CSV file.
ODD_CELLS = ['a "quoted" word', '"', '""', "back\\slash", 'both \\" of them', "two\nlines", "two\r\nlines", "\n", "a\rb", " outer ", "\t", "1,,2", "1,2\n3,4", "05",
             "202105.0", "nan", "-", "NaN", "null", "#1", "é漢😀", "'", ";", "x" * 5000, "\\", "\\n"]


def write_export(path, columns: list[str], rows: list[list[str | None]]) -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerows([columns, *rows])


def test_every_cell_comes_back(spark, tmp_path):
    columns = [f.name for f in text_schema(spec.A).fields]
    rows = [[f"T{k}", *(ODD_CELLS[(k + i) % len(ODD_CELLS)] if (k + i) % 5 else None for i in range(len(columns) - 1))] for k in range(60)] * 2
    write_export(tmp_path / "a_sittings.csv", columns, rows)
    write_export(tmp_path / "train_labels.csv", ["test_id", "test", "label"], [["T1", "A", "0"], ["T2", "A", "1"]])
    write_export(tmp_path / "score_requests.csv", ["test_id", "test"], [["T3", "A"], ["gone", "B"]])
    out = import_csv(spark, str(tmp_path), f"{tmp_path}/out")
    got = imported_cells(spark, out).collect()
    found = Counter((r.test_id, tuple(r.fields[c] for c in columns[1:])) for r in got if r.source == "a_sittings")
    assert found == Counter((r[0], tuple(x or None for x in r[1:])) for r in rows)
    assert {(r.test_id, r.fields["label"]) for r in got if r.source == "train_labels"} == {("T1", "0"), ("T2", "1")}
    assert {r.source for r in got} == set(EXPORTS) - {"b_sittings"}
    assert dict(spark.read.parquet(f"{out}/train_labels.parquet").dtypes)["label"] == "int"
    assert tables.training_table(spark, out).count() == 4 and tables.scoring_table(spark, out).count() == 3
    assert Counter(map(tuple, read_sittings(spark, str(tmp_path), "A", "csv").collect())) == Counter(map(tuple, read_sittings(spark, out, "A").collect()))


def test_each_sitting_is_kept_once_or_set_apart(spark, odd_dir, tmp_path):
    got = {r.test_id: (r.copies, r.versions, r.status) for r in split_sittings(spark, odd_dir, f"{tmp_path}/clean").collect()}
    records, rows = defaultdict(Counter), {}
    for name in ("a_sittings", "b_sittings"):
        rows[name] = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").collect()]
        for r in rows[name]:
            records[r[0]][name, r] += 1
    assert got == {k: (sum(v.values()), len(v), "kept" if len(v) == 1 else "quarantined") for k, v in records.items()}
    assert {x[2] for x in got.values()} == {"kept", "quarantined"}
    for name in rows:
        kept, apart = ([tuple(r) for r in spark.read.parquet(f"{tmp_path}/clean/{prefix}{name}.parquet").collect()] for prefix in ("", "quarantined_"))
        assert sorted(kept, key=str) == sorted({r for r in rows[name] if got[r[0]][1] == 1}, key=str)
        assert sorted(apart, key=str) == sorted({r for r in rows[name] if got[r[0]][1] > 1}, key=str)
    again = split_sittings(spark, f"{tmp_path}/clean", f"{tmp_path}/again").collect()
    assert {r.test_id for r in again} == {k for k, v in got.items() if v[1] == 1} and {(r.copies, r.versions) for r in again} == {(1, 1)}


def test_null_and_empty_text_are_different_records(spark, tmp_path):
    fields = text_schema(spec.A)
    blank = [None] * (len(fields) - 1)
    sittings = [["T1", *blank], ["T1", "", *blank[1:]], ["T2", *blank], ["T2", *blank], ["T3", "x", *blank[1:]], ["T4", "x ", *blank[1:]]]
    spark.createDataFrame(sittings, fields).write.parquet(f"{tmp_path}/a_sittings.parquet")
    spark.createDataFrame([["T3", "x", *[None] * (len(text_schema(spec.B)) - 2)]], text_schema(spec.B)).write.parquet(f"{tmp_path}/b_sittings.parquet")
    got = {r.test_id: (r.copies, r.versions) for r in split_sittings(spark, str(tmp_path), f"{tmp_path}/clean").collect()}
    assert got == {"T1": (2, 2), "T2": (2, 1), "T3": (2, 2), "T4": (1, 1)}
