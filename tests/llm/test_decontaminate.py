"""Benchmark windows against a brute-force search on small rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from aptirisk.llm import decontaminate


def words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    own, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == w[k:k + size]:
                    hit.update(range(at, at + size))
                    names.add(name)
    return len(own), len(hit), sorted(str(n) for n in names if n is not None)


@pytest.fixture(params=[4 << 20, 200])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", request.param)


def cases():
    rng = np.random.default_rng(1)
    vocabulary = [f"w{k}é" for k in range(500)]
    items = [(k, " ".join(rng.choice(vocabulary, n))) for k, n in enumerate([30, 12, 10, 9, 3, 1, 25, 40])]
    items += [(3, "short item again"), (90, items[0][1]), (None, "an item that nobody ever gave an id of its own"), (91, None), (92, " .. ")]
    texts = [" ".join(rng.choice(vocabulary, 80)) for _ in range(12)]
    texts += [t + ",  " + items[k][1].upper().replace("É", "é") + "\n" + t for k, t in enumerate(texts[:8])]
    texts += [None, "", "--", items[10][1], "Short ITEM, again!", items[0][1][5:], " ".join(items[0][1].split()[:9])]
    return items, [(k, t, 5) for k, t in enumerate(texts)]


def test_marks_equal_brute_force(spark, block_bytes):
    items, rows = cases()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    marked, names = decontaminate.mark(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert names[0] == "n_words_"
    got = {r.doc_id: (r[names[0]], r[names[1]], r[names[3]]) for r in marked.collect()}
    assert got == {k: plain(t, items) for k, t, _ in rows}


def test_passages_go_and_clean_texts_stay(spark, block_bytes):
    items, rows = cases()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, benchmark).collect()}
    before = {k: t for k, t, _ in rows}
    found = {k: plain(t, items) for k, t in before.items()}
    assert all(kept[k] == before[k] for k in before if not found[k][1])
    assert set(kept) == {k for k, (n, hit, _) in found.items() if 2 * hit <= n}
    assert all(plain(t, items)[1] == 0 for t in kept.values())
    assert decontaminate.remove_passages(docs, benchmark.limit(0)).count() == len(rows)
    assert decontaminate.remove_passages(docs.limit(0), benchmark).count() == 0


def test_repeated_rows_and_a_very_long_text(spark, block_bytes):
    items = [(1, " ".join(f"a{k}" for k in range(40))), (2, " ".join(f"b{k}" for k in range(40)))]
    long = " ".join(f"x{k}" for k in range(200_000))
    rows = [(1, items[0][1])] * 3 + [(None, items[1][1])] * 2 + [(2, f"{long} {items[0][1]} {long}")]
    marked, names = decontaminate.mark(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id or 0, r[names[0]], r[names[1]], r[names[3]]) for r in marked.collect())
    assert got == [(0, 40, 40, ["2"])] * 2 + [(1, 40, 40, ["1"])] * 3 + [(2, 400_040, 40, ["1"])]
