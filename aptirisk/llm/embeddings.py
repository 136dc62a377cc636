"""Near-duplicate embeddings by quantised tile products.

Every two distinct vectors are compared once. They are dealt to strips of bounded size, and
each pair of strips is one tile: a task that multiplies the vectors as 8-bit integers. A
vector's quantisation error, known exactly, bounds how far such a product can be from the
cosine, so only pairs that may reach the threshold are compared again in double precision.
A tile returns link counts and a spanning set of its links, never the pairs themselves.

The number of comparisons grows with the square of the number of distinct vectors, and each
vector is sent to as many tiles as there are strips.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aptirisk.llm.components import stars
from aptirisk.llm.simhash import Groups
from aptirisk.llm.workspace import stored

THRESHOLD = 0.9
STRIP_BYTES = 48 << 20  # vectors of one strip; a task holds two strips
LEAST_STRIPS, LEAST_ROWS = 8, 1_000  # small tables are divided too, down to this many vectors a strip
ROWS, COLUMNS = 1024, 4096  # products held in memory at a time
EXACT_DIMENSIONS = 1024  # products of so many 8-bit numbers add up exactly in single precision
ROUNDING = 1e-6  # more than all rounding errors of a bound together


def directions(vectors: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1, in double precision; rows without a direction (zero or not finite) become NaN."""
    x = vectors.astype(np.float64)
    with np.errstate(invalid="ignore", divide="ignore"):
        x /= np.abs(x).max(1, initial=0, keepdims=True)  # so that squares neither overflow nor vanish
        return x / np.sqrt((x * x).sum(1, keepdims=True))


class Quantised:
    """Unit vectors as 8-bit integers times a step of their own, and the length of what that leaves out."""

    def __init__(self, unit: np.ndarray) -> None:
        self.unit = unit
        self.step = np.abs(unit).max(1) / 127
        self.codes = np.rint(unit / self.step[:, None]).astype(np.int8)
        self.error = np.sqrt(((unit - self.codes * self.step[:, None]) ** 2).sum(1))

    def products(self, rows: slice, other: Quantised, columns: slice) -> np.ndarray:
        """Integer products of codes, by the matrix routines for single precision."""
        total = np.float32(0)
        for k in range(0, self.codes.shape[1], EXACT_DIMENSIONS):
            part = slice(k, k + EXACT_DIMENSIONS)
            total = total + self.codes[rows, part].astype(np.float32) @ other.codes[columns, part].astype(np.float32).T
        return total


def near_pairs(a: Quantised, b: Quantised, threshold: float, same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs with a cosine of at least ``threshold``, a block at a time; with ``same`` each pair of one set once.

    With x = x' + e and y = y' + f, where x' and y' are what the codes stand for, x.y differs from
    x'.y' = x.y - e.y - x'.f by at most |e| + (1 + |e|) |f|.
    """
    for i in range(0, len(a.unit), ROWS):
        rows = slice(i, i + ROWS)
        for j in range(i // COLUMNS * COLUMNS if same else 0, len(b.unit), COLUMNS):
            columns = slice(j, j + COLUMNS)
            largest = b.error[columns].max()
            least = (threshold - ROUNDING - a.error[rows] - (1 + a.error[rows]) * largest) / a.step[rows]
            products = a.products(rows, b, columns)
            products *= b.step[columns].astype(np.float32)
            x, y = np.nonzero(products >= least.astype(np.float32)[:, None])
            if not len(x):
                continue
            # Candidates in full precision: one product of the vectors that have any.
            own, own_at = np.unique(x, return_inverse=True)
            others, other_at = np.unique(y, return_inverse=True)
            cosines = a.unit[rows][own] @ b.unit[columns][others].T
            near = cosines[own_at, other_at] >= threshold
            x, y = x[near] + i, y[near] + j
            if same:
                x, y = x[x < y], y[x < y]
            yield x, y


def _contents(column: pa.Array) -> list[bytes | None]:
    """The numbers of each vector that can be compared, None for the others."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    ends = np.cumsum(sizes)
    kind = np.float64 if column.type.value_type == pa.float64() else np.float32
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind) + kind(0)  # makes -0 equal to 0; null is NaN
    unusable, other = (np.concatenate([[0], np.cumsum(x)]) for x in (~np.isfinite(values), values != 0))
    usable = (unusable[ends] == unusable[ends - sizes]) & (other[ends] > other[ends - sizes])
    return [values[end - size:end].tobytes() if ok else None for end, size, ok in zip(ends.tolist(), sizes.tolist(), usable.tolist())]


def _search_tile(table: pa.Table, threshold: float, kind: type) -> pa.Table:
    """Links of one tile: per vector with any, how many rows it links to and the least vector of its group there."""
    table = table.sort_by("node")  # the first member of a group is its least one
    ids, copies, strip = (table[c].to_numpy() for c in ("node", "copies", "strip"))
    vectors, size = table["vector"], pc.binary_length(table["vector"]).to_numpy()
    first, last = table["tile_a"][0].as_py(), table["tile_b"][0].as_py()
    links, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
    for length in np.unique(size):
        sides = [np.flatnonzero((size == length) & (strip == s)) for s in ([first] if first == last else [first, last])]
        if not all(map(len, sides)):
            continue
        parts = [Quantised(directions(np.frombuffer(b"".join(vectors.take(side).to_pylist()), kind).reshape(len(side), -1))) for side in sides]
        for x, y in near_pairs(parts[0], parts[-1], threshold, same=first == last):
            x, y = sides[0][x], sides[-1][y]
            links += np.bincount(x, copies[y], len(ids)).astype(np.int64) + np.bincount(y, copies[x], len(ids)).astype(np.int64)
            groups.join(x, y)
    found = links > 0
    return pa.table({"node": ids[found], "links": links[found], "root": ids[groups.roots(np.arange(len(ids)))[found]]})


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """For ``vectors`` (vec_id long, embedding array): per row vec_id, n_links, component_id and kept.

    n_links counts the other rows with a cosine of at least ``threshold``; component_id is the
    smallest vec_id that a chain of links reaches; kept marks the rows that have that id. Vectors
    that are null, empty, zero or hold a null or non-finite component link with nothing, nor do
    vectors of different lengths. Repeated rows and equal vectors link with each other. A row without a
    vec_id links with nothing and is not kept. If different vectors share a vec_id that stands for
    either of them (the smallest of all rows with the vector), they count as linked.
    """
    kind = np.float64 if vectors.schema["embedding"].dataType.elementType.simpleString() == "double" else np.float32

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = _contents(batch.column(1))
            digests = [v and hashlib.blake2b(v, digest_size=16).digest() for v in contents]
            yield pa.record_batch([batch.column(0), pa.array(digests, pa.binary()), pa.array(contents, pa.binary())], ["vec_id", "digest", "vector"])

    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
    rows = named.mapInArrow(read, "vec_id long, digest binary, vector binary")
    distinct = stored(rows.where("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    n, size = distinct.agg(F.count("*"), F.sum(F.octet_length("vector"))).first()
    strips = max(-(-(size or 0) // STRIP_BYTES), min(LEAST_STRIPS, n // LEAST_ROWS), 1)

    dealt = distinct.withColumn("strip", F.pmod(F.xxhash64("digest"), F.lit(strips)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(strips - 1))))
    tiles = dealt.select("node", "copies", "vector", "strip", F.least("strip", "other").alias("tile_a"), F.greatest("strip", "other").alias("tile_b"))
    found = stored(tiles.repartition(strips * (strips + 1) // 2, "tile_a", "tile_b").groupBy("tile_a", "tile_b").applyInArrow(
        lambda table: _search_tile(table, threshold, kind), "node long, links long, root long"), "vector-links")

    groups = stars(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    known = (distinct.join(counts, F.col("node") == F.col("linked"), "left").drop("linked")
             .join(groups.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
             .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "node").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "digest").join(known, "digest", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
