"""SimHash groups against a brute-force version on small rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash

from aptirisk.llm import simhash
from aptirisk.llm.components import stars


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(rows: list[tuple[int, int]], bits: int) -> dict[int, int]:
    ids = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= bits and ids[i] > ids[j]:
                    ids[i], changed = ids[j], True
    return ids


TEXTS = [None, "", "  \n", "One", "one two", "One two three", "one  two\tthree\n", "É one two THREE four", "a b c d e f g " * 40,
         "a b c d e f g " * 40 + "x", " nbsp stays a word", "ten " * 5000]


def test_fingerprints_equal_the_plain_definition():
    got = simhash.fingerprints_of(pa.array(TEXTS), 3)
    assert [int(x) for x in got] == [plain_fingerprint(t) for t in TEXTS]


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(60)]
    texts += [t + " tail" for t in texts[:30]] + texts[:20] + TEXTS
    rows = [(7 * k + 3, t, "n") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r.component_id for r in simhash.group_near_copies(docs).collect()}
    assert got == plain_components([(i, plain_fingerprint(t)) for i, t, _ in rows], 2)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(None, "only copy without an id"), (5, "x y z"), (5, "x y z"), (9, "x y z"), (None, "x y z"), (5, "a wholly different text with the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(simhash.one_of_each(docs).collect(), key=str)
    assert [tuple(r) for r in kept] == [(5, "a wholly different text with the same id"), (5, "x y z"), (None, "only copy without an id")]
    assert simhash.group_near_copies(docs.limit(0)).count() == 0


def test_tree_finds_every_near_pair():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 4000), dtype=np.uint64)
    keys = np.unique(np.concatenate([keys, keys[:900] ^ flips[0, :900], keys[:900] ^ flips[0, :900] ^ flips[1, :900]]))
    tree, shards = simhash.fit_tree(keys[::2], 16, 2)
    assert shards > 4
    home, guests = {}, {}
    for shard, part, at_home in simhash.route(tree, keys, 2):
        (home if at_home else guests)[shard] = part
    assert sum(map(len, home.values())) == len(keys)
    near = simhash.distance(keys[:, None], keys[None, :]) <= 2
    position = {k: i for i, k in enumerate(keys.tolist())}
    groups, wanted = simhash.Groups(len(keys)), simhash.Groups(len(keys))
    wanted.join(*np.nonzero(near))
    for shard in home:
        a, b = simhash.spanning_links(home[shard], guests[shard], 2)
        groups.join(np.array([position[k] for k in a.tolist()], int), np.array([position[k] for k in b.tolist()], int))
    assert (groups.roots(np.arange(len(keys))) == wanted.roots(np.arange(len(keys)))).all()


def test_long_chains_become_one_star(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in stars(edges).collect()} == {(k, 0) for k in range(1, 41)} | {(101, 100)}
