"""Links between embeddings against a brute-force comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from aptirisk.llm import embeddings


def brute_force(rows: list[tuple[int, list | None]], threshold: float) -> dict[int, tuple[int, int]]:
    """vec_id -> links and component, by comparing every pair."""
    units = {}
    for key, vector in rows:
        x = np.array(vector if vector and None not in vector else [np.nan], np.float32).astype(float)
        if np.isfinite(x).all() and x.any():
            units[key] = x / np.linalg.norm(x)
    near = {a: [b for b in units if b != a and len(units[a]) == len(units[b]) and units[a] @ units[b] >= threshold] for a in units}
    out = {}
    for key, _ in rows:
        seen, todo = {key}, [key]
        while todo:
            todo = [b for a in todo for b in near.get(a, []) if b not in seen and not seen.add(b)]
        out[key] = len(near.get(key, [])), min(seen)
    return out


def odd_rows(rng: np.random.Generator, n: int, size: int) -> list[tuple[int, list | None]]:
    base = rng.normal(size=(n, size))
    rows = [base[k] for k in range(n)]
    rows += [base[k] + rng.normal(size=size) * s for k in range(n // 4) for s in (0.3, 0.45, 0.5)]  # around the threshold
    rows += [base[0]] * 5 + [base[1] * 1e-30, base[1] * 1e30]
    rows = [r.astype(np.float32).tolist() for r in rows]
    rows += [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), rows[0][:-1], rows[0][:-1]]
    keys = rng.permutation(len(rows)).tolist()
    return list(zip(keys, rows))


@pytest.mark.parametrize("strip_bytes", [48 << 20, 4_000])
def test_links_equal_brute_force(spark, monkeypatch, strip_bytes):
    monkeypatch.setattr(embeddings, "STRIP_BYTES", strip_bytes)
    rows = odd_rows(np.random.default_rng(3), 60, 24)
    got = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(rows, 0.9)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(4, [1.0, 2.0], 0), (4, [1.0, 2.0], 0), (None, [1.0, 2.0], 0), (9, [1.0, 2.1], 0), (2, [-1.0, 2.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, strip int")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in embeddings.link_vectors(vectors).collect())
    assert got == [(0, 0, None, False), (2, 0, 2, True), (4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False)]
    assert embeddings.link_vectors(vectors.limit(0)).count() == 0


def test_no_pair_is_lost_to_quantisation():
    """Pairs a hair above and below the threshold, in few and in many dimensions."""
    rng = np.random.default_rng(5)
    for size in (2, 64, 3000):
        x = embeddings.directions(rng.normal(size=(300, size)))
        across = rng.normal(size=x.shape)
        across = embeddings.directions(across - (across * x).sum(1, keepdims=True) * x)
        cosine = 0.9 + rng.choice([-1e-9, 1e-9, 1e-3, -1e-3], 300)
        y = cosine[:, None] * x + np.sqrt(1 - cosine**2)[:, None] * across
        found = {(i, j) for a, b in embeddings.near_pairs(embeddings.Quantised(x), embeddings.Quantised(y), 0.9) for i, j in zip(a.tolist(), b.tolist())}
        assert found == set(zip(*(k.tolist() for k in np.nonzero(x @ y.T >= 0.9))))
        assert {i for i, j in found if i == j} == set(np.flatnonzero(cosine >= 0.9).tolist())
