"""Importance ranks against plain code that spells out every feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aptirisk.llm import importance

ODD = [None, "", " \n\t", "one", "a b", "A-b  c\x00d", "ÄB äb É x   y", "z" * 70_000, "tab\tand\x7fdel", "日本語 テキスト", "0 0 0 0", "   "]


def plain_features(text: str | None) -> tuple[list[int], int]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def plain_ranks(docs: list[tuple], target: list[str | None]) -> dict[int, tuple]:
    s, t = (Counter(f for text in texts for f in plain_features(text)[0]) for texts in ([d[1] for d in docs], target))
    every_s, every_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = {}
    for key, text in docs:
        own, n_words = plain_features(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * every_s / ((s[b] + 1) * every_t))) for b in own]
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain) // len(gain) if gain else 0
        rows[key] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words]
    able = sorted((k for k in rows if rows[k][4] >= 20), key=lambda k: (-rows[k][2], k))
    for rank, key in enumerate(able[:25 * len(able) // 100]):
        rows[key][3] = rank + 1
    return {k: tuple(v[:4]) for k, v in rows.items()}


@pytest.mark.parametrize("stretch", [4 << 20, 40])
def test_features_are_those_of_the_spelled_out_words(monkeypatch, stretch):
    monkeypatch.setattr(importance, "STRETCH", stretch)
    texts = ODD + ["the same words again and again and the same"] * 3
    buckets, text, n_words = importance.features(pa.array(texts, pa.string()), 10_000)
    assert n_words.tolist() == [plain_features(t)[1] for t in texts]
    for k, t in enumerate(texts):
        assert sorted(buckets[text == k].tolist()) == sorted(plain_features(t)[0])
    assert len(importance.features(pa.array([], pa.string()), 10)[0]) == 0


def test_composed_checksums():
    for a, b in ((b"", b""), (b"x", b""), (b"", b"yz"), (b"first", b"s" * 5000), (b"q" * 33, b"\0" * 257)):
        got = importance.composed(np.array([zlib.crc32(a)], np.uint32), np.array([zlib.crc32(b)], np.uint32), np.array([len(b)]))
        assert got[0] == zlib.crc32(a + b)


def test_ranks_equal_plain_ones(spark):
    rng = np.random.default_rng(6)
    texts = ODD + [" ".join(f"w{x}" for x in rng.integers(0, 60, rng.integers(5, 80))) for _ in range(150)]
    docs = list(enumerate(texts))
    target = ["w1 w2 w3 w4 w5"] * 4 + [None, "w1 w2"]
    rows = spark.createDataFrame([(k, t, 0, 0) for k, t in docs], "doc_id long, text string, score int, rank int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in importance.rank_documents(rows, goal).collect()}
    assert got == plain_ranks(docs, target)
    drawn = importance.resample(rows, goal)
    assert drawn.columns == rows.columns
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(k for k, v in got.items() if v[3])


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    long = "words " * 30
    rows = spark.createDataFrame([(1, long)] * 4 + [(None, long)] * 4, "doc_id long, text string")
    got = importance.rank_documents(rows, rows.limit(0), percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4] and len({(r.doc_id, r.score) for r in got}) == 2
    assert importance.rank_documents(rows.limit(0), rows).count() == 0
