"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint takes, bit by bit, the majority over the hashes of its word
shingles. Distinct fingerprints are partitioned by their Hamming distance from vantage
points: a tree fitted on a bounded sample sends every fingerprint to one home shard, and
also to each shard whose boundary is near enough for a partner to lie behind it (the
triangle inequality rules out the others). A shard is searched with a tree of its own, so
all pairs within the allowed distance are found. A shard returns only a spanning set of
its links, never all pairs, and the links are joined to components across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm import bytetext
from aptirisk.llm.components import stars
from aptirisk.llm.workspace import stored

SEED = 42
SHARD_ROWS = 16_000  # fingerprints at home in one shard, about, while that gives few shards
FEW_SHARDS, LARGE_SHARD_ROWS = 64, 1_000_000  # beyond them shards grow first: every boundary sends copies to both sides
SAMPLE_ROWS = 200_000  # fingerprints the shared tree is fitted on, at most about, or 100 a shard
BRUTE_PAIRS = 1 << 21  # comparisons for which splitting further does not pay
BLOCK_PAIRS = 1 << 20  # comparisons held in memory at a time
HASHES = 1 << 15  # shingle hashes held in memory at a time


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text; 0 for a text without words (null too)."""
    data, offsets = bytetext.buffer_of(texts)
    starts, ends, first = bytetext.spans(data, offsets, bytetext.NOT_WHITESPACE)
    # Every word in lower case, then one space: a shingle is a slice of that text.
    inside = bytetext.NOT_WHITESPACE[data]
    keep = inside.copy()
    keep[ends[ends < len(data)]] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    text = np.where(inside, bytetext.LOWER[data], np.uint8(0x20))[keep].tobytes()
    starts, ends = place[starts], place[ends]

    n_words = np.diff(first)
    size = np.minimum(n_words, shingle_words)
    count = np.where(n_words > 0, n_words - size + 1, 0)
    document = np.repeat(np.arange(len(count)), count)
    before = np.cumsum(count) - count
    head = first[:-1][document] + np.arange(len(document)) - before[document]
    tail = head + size[document] - 1

    ones = np.zeros((len(count), 64), np.int64)
    digest = xxhash.xxh64_digest
    for k in range(0, len(document), HASHES):
        own = slice(k, k + HASHES)
        hashes = b"".join([digest(text[a:b], SEED) for a, b in zip(starts[head[own]].tolist(), ends[tail[own]].tolist())])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        present, at = np.unique(document[own], return_index=True)
        ones[present] += np.add.reduceat(bits, at, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > count[:, None], axis=1).view(">u8").astype(np.uint64).ravel()


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


@dataclass
class Node:
    """Fingerprints within ``radius`` of the vantage point are inside; a leaf has only its shard's number."""

    shard: int = -1
    vantage: np.uint64 = np.uint64(0)
    radius: int = 0
    inside: Node | None = None
    outside: Node | None = None


def choose_vantage(keys: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """Of a few evenly spaced members, the point and median distance with the fewest members near the boundary."""
    best = None
    for vantage in keys[np.linspace(0, len(keys) - 1, min(8, len(keys))).astype(int)]:
        away = distance(keys, vantage)
        for radius in {int(np.median(away)), int(np.median(away)) - 1}:
            within = np.count_nonzero(away <= radius)
            if min(within, len(keys) - within) * 8 >= len(keys):
                near = np.count_nonzero(np.abs(away.astype(int) - radius) <= reach)
                if best is None or near < best[0]:
                    best = near, vantage, radius
    return best and best[1:]


def fit_tree(sample: np.ndarray, shards: int, reach: int) -> tuple[Node, int]:
    """A tree of about ``shards`` leaves, and how many it has."""
    count, least = 0, max(64, len(sample) // max(shards, 1))

    def grow(keys: np.ndarray) -> Node:
        nonlocal count
        split = choose_vantage(keys, reach) if len(keys) > least and shards > 1 else None
        if split is None:
            count += 1
            return Node(shard=count - 1)
        inside = distance(keys, split[0]) <= split[1]
        return Node(-1, *split, grow(keys[inside]), grow(keys[~inside]))

    return grow(np.sort(sample)), count


def route(tree: Node, keys: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """For each shard: the fingerprints at home there (True) and those that visit it (False).

    Of two near fingerprints on either side of a boundary, the outer one visits the inner side.
    """
    stack = [(tree, keys, keys[:0])]
    while stack:
        node, home, guests = stack.pop()
        if node.shard >= 0:
            yield node.shard, home, True
            yield node.shard, guests, False
        elif len(home) + len(guests):
            (inner, inner_guests), (outer, outer_guests) = divide(home, guests, node.vantage, node.radius, reach)
            stack += [(node.inside, inner, inner_guests), (node.outside, outer, outer_guests)]


def divide(home: np.ndarray, guests: np.ndarray, vantage: np.uint64, radius: int, reach: int, keys: np.ndarray | None = None):
    """Home and guest members for the inner and the outer side; with ``keys`` the members are positions in it."""
    away, guests_away = (distance(x if keys is None else keys[x], vantage).astype(int) for x in (home, guests))
    inner, outer = home[away <= radius], home[away > radius]
    visit = np.concatenate([guests[guests_away <= radius + reach], home[(away > radius) & (away <= radius + reach)]])
    return (inner, visit), (outer, guests[guests_away > radius - reach])


class Groups:
    """Disjoint groups of positions, joined by arrays of links."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def roots(self, at: np.ndarray) -> np.ndarray:
        found = self.parent[at]
        while not np.array_equal(higher := self.parent[found], found):
            found = higher
        self.parent[at] = found
        return found

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def spanning_links(home: np.ndarray, guests: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every two fingerprints within ``reach`` of each other, of which one at least is at home."""
    keys = np.concatenate([home, guests])
    groups = Groups(len(keys))
    stack = [(np.arange(len(home)), np.arange(len(home), len(keys)))]
    while stack:
        own, visiting = stack.pop()
        size = len(own) * (len(own) + len(visiting))
        split = choose_vantage(keys[own], reach) if size > BRUTE_PAIRS else None
        if split is not None:
            stack += divide(own, visiting, *split, reach, keys)
            continue
        others = np.concatenate([own, visiting])
        step = max(1, BLOCK_PAIRS // max(len(others), 1))
        for k in range(0, len(own), step):
            a, b = np.nonzero(distance(keys[own[k:k + step]][:, None], keys[others[k:]][None, :]) <= reach)
            apart = a != b
            groups.join(own[k + a[apart]], others[k + b[apart]])
    root = groups.roots(np.arange(len(keys)))
    linked = root != np.arange(len(keys))
    return keys[linked], keys[root[linked]]


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, text_hash and fingerprint (its 64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches):
            values = fingerprints_of(batch.column("text"), shingle_words).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), pa.array(values)], ["doc_id", "text_hash", "fingerprint"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {kind}, text_hash long, fingerprint long")


def near_links(distinct: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``reach`` bits of each other."""
    n = distinct.count()
    shards = max(min(-(-n // SHARD_ROWS), FEW_SHARDS), -(-n // LARGE_SHARD_ROWS))
    every = max(1, -(-n // max(SAMPLE_ROWS, 100 * shards)))
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).select("fingerprint").toPandas()["fingerprint"]
    tree, _ = fit_tree(sample.to_numpy(np.int64).view(np.uint64), shards, reach)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, keys, home in route(tree, batch.column(0).to_numpy().view(np.uint64), reach):
                if len(keys):
                    yield pa.record_batch([pa.array(np.full(len(keys), shard, np.int32)), pa.array(keys.view(np.int64)),
                                           pa.array(np.full(len(keys), home))], ["shard", "fingerprint", "home"])

    def search(shard: pa.Table) -> pa.Table:
        keys, home = shard["fingerprint"].to_numpy().view(np.uint64), shard["home"].to_numpy()
        a, b = spanning_links(keys[home], keys[~home], reach)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    sent = distinct.select("fingerprint").mapInArrow(send, "shard int, fingerprint long, home boolean")
    return sent.groupBy("shard").applyInArrow(search, "a long, b long")


def group_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, fingerprint, and its group's representative.

    Rows are grouped when a chain of fingerprints that each differ in at most ``max_bits``
    bits joins them. The representative (component_id, component_hash) is the group's row
    with the smallest doc_id, then text hash; a null doc_id comes last. Texts without words
    have fingerprint 0. Repeated rows get the same result. An empty table gives an empty one.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    links = stars(near_links(nodes, max_bits))
    members = nodes.join(links, nodes.fingerprint == links.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = members.groupBy("root").agg(F.min("first").alias("first"))
    named = members.select("fingerprint", "root").join(firsts, "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("component_hash"))
    return rows.join(named, "fingerprint")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that represent their group; a repeated representative stays once."""
    groups = group_near_copies(docs.select("doc_id", "text"), shingle_words, max_bits)
    chosen = groups.select(F.struct("component_id", "component_hash").alias("row")).distinct()
    row = F.struct(F.col("doc_id").alias("component_id"), F.xxhash64("text").alias("component_hash"))
    nested = docs.select(F.struct(*docs.columns).alias("document"), row.alias("row"))
    return nested.join(chosen, "row", "left_semi").groupBy("row").agg(F.first("document").alias("document")).select("document.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document, over three-word shingles and two bits."""
    groups = group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
