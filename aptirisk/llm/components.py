"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptirisk.llm.workspace import only_last_kept, stored

LINKS_PER_TASK = 200_000


def _to_neighbours_minimum(edges: DataFrame, tasks: int) -> DataFrame:
    """Link every neighbour of a node to the least of that node and its neighbours.

    The minimum is an aggregate joined back, so a node with many neighbours is never one group.
    """
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least")).coalesce(tasks)
    return edges.join(least, "u").coalesce(tasks)


def stars(edges: DataFrame) -> DataFrame:
    """For ``edges`` (a, b): one row (node, root) per linked node, root being the component's least node.

    Roots themselves have no row. Alternates two steps until nothing changes: larger
    neighbours move to a node's least neighbour, then smaller ones do. Each round's links are
    a written table, at most as many as there were edges; a round uses as many tasks as they need.
    """
    with only_last_kept(edges.sparkSession):
        return _stars(edges)


def _stars(edges: DataFrame) -> DataFrame:
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.toDF("node", "root")
        before, tasks = state, 1 + state[0] // LINKS_PER_TASK
        both = current.union(current.select(F.col("v"), F.col("u"))).toDF("u", "v").coalesce(tasks)
        large = _to_neighbours_minimum(both, tasks).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct().coalesce(tasks)
        small = _to_neighbours_minimum(large, tasks)
        moved = small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        current = stored(moved.union(small.select("u", F.col("least").alias("v"))).distinct().coalesce(tasks), "links")
