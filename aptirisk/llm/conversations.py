"""A prefix trie of conversations, by vertical bitmaps.

A node is a distinct sequence of first turns; its members are the conversations that start
with it. Conversations are sorted, so that those with a common start lie together, and cut
into shards. A shard keeps, for every (position, turn), the set of its conversations that
have this turn there, as a bitmap. A node's children are the intersections of its own bitmap
with those of the next position. What a node needs to know about its members is a count of
bits, so the shards' findings are added up, node by node, whatever the size of a node.

Sums over whole subtrees are made the same way. Every node belongs to its smallest member, so
a first pass finds from which depth on each conversation has nodes of its own; in the second,
the distinct nodes below a node are counted on its members.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptirisk.llm.workspace import stored

SHARD_CONVERSATIONS, SHARD_TURNS = 2048, 1 << 16  # a shard ends with the conversation that reaches either
ROOT = bytes(16)


def from_turns(turns: DataFrame) -> DataFrame:
    """conv_id and its turns (role, text), in the order of ``turn``, from rows (conv_id, turn, role, text).

    A null turn comes first; turns that share a number are ordered by role, then text. A null role
    or text becomes empty, repeated rows are repeated turns, and rows without conv_id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _fingerprints(conversations: DataFrame) -> DataFrame:
    """conv_id and, per turn, a 128-bit hash of role and text and the text's number of characters."""
    def step(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.struct(F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text))).alias("turn"), F.char_length(text).alias("size"))

    steps = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), step)
    one_each = conversations.where("conv_id is not null").select("conv_id", steps.alias("steps")).groupBy("conv_id")
    return one_each.agg(F.flatten(F.sort_array(F.collect_list("steps"))).alias("steps"))


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


class Shard:
    """Some conversations, numbered by ascending id, with their bitmaps.

    ``own_from`` is the first depth at which a conversation is its node's smallest member, ``leaf``
    whether its last node is its own and has no children.
    """

    def __init__(self, ids: list[int], turns: list[list[bytes]], sizes: list[list[int]], own_from: list[int], leaf: list[bool]) -> None:
        self.ids, self.turns, self.sizes = ids, turns, sizes
        self.having: dict[tuple[int, bytes], int] = defaultdict(int)
        self.ending: dict[int, int] = defaultdict(int)
        starting: dict[int, int] = defaultdict(int)
        self.leaves = 0
        for k, own in enumerate(turns):
            bit = 1 << k
            for place in enumerate(own):
                self.having[place] |= bit
            self.ending[len(own)] |= bit
            starting[own_from[k]] |= bit
            self.leaves |= bit * leaf[k]
        self.owning = [starting[0]]
        for depth in range(1, max(self.ending) + 2):
            self.owning.append(self.owning[-1] | starting[depth])

    def nodes(self) -> dict[str, list]:
        """All nodes, depth first, parents before children; sums hold this shard's members only."""
        out: dict[str, list] = {name: [] for name in ("path", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")}
        above: list[int] = []
        todo = [(-1, (1 << len(self.ids)) - 1, 0, ROOT, None)]
        while todo:
            parent_at, members, depth, path, parent = todo.pop()
            first = next(_bits(members))
            ending = members & self.ending.get(depth, 0)
            further = members ^ ending
            size = self.sizes[first][depth - 1] if depth else 0
            above.append(parent_at)
            for name, value in (("path", path), ("parent", parent), ("depth", depth), ("conv_id", self.ids[first]), ("n_convs", members.bit_count()),
                                ("n_children", (further & self.owning[depth + 1]).bit_count()), ("n_leaves", (members & self.leaves).bit_count()),
                                ("saved", size * (members & ~self.owning[depth]).bit_count()), ("ends", [self.ids[k] for k in _bits(ending)])):
                out[name].append(value)
            at = len(above) - 1
            while further:
                turn = self.turns[next(_bits(further))][depth]
                child = further & self.having[depth, turn]
                further ^= child
                todo.append((at, child, depth + 1, hashlib.blake2b(path + turn, digest_size=16).digest(), path))
        for at in range(len(above) - 1, 0, -1):
            out["saved"][above[at]] += out["saved"][at]
        return out


_NODES = pa.schema([("path", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.list_(pa.int64()))])


def _walk(batches: Iterator[pa.RecordBatch], shard_conversations: int) -> Iterator[pa.RecordBatch]:
    """The nodes of every shard of rows (conv_id, steps, own_from, leaf)."""
    waiting: list[tuple] = []
    n_turns = 0

    def finish() -> pa.RecordBatch:
        waiting.sort(key=lambda row: row[0])
        return pa.record_batch([pa.array(v, _NODES.field(k).type) for k, v in Shard(*map(list, zip(*waiting))).nodes().items()], schema=_NODES)

    for batch in batches:
        steps = batch.column(1)
        turns, sizes = (pa.ListArray.from_arrays(steps.offsets, steps.values.field(k)) for k in (0, 1))
        for k in range(batch.num_rows):
            own = turns[k].as_py()
            waiting.append((batch.column(0)[k].as_py(), own, sizes[k].as_py(), batch.column(2)[k].as_py(), batch.column(3)[k].as_py()))
            n_turns += len(own)
            if len(waiting) >= shard_conversations or n_turns >= SHARD_TURNS:
                yield finish()
                waiting, n_turns = [], 0
    if waiting:
        yield finish()


def _shard_nodes(conversations: DataFrame, shard_conversations: int) -> DataFrame:
    """Nodes by shard; sorting by turns and id also spreads conversations that are all alike."""
    ordered = conversations.repartitionByRange("steps", "conv_id").sortWithinPartitions("steps", "conv_id")
    return ordered.mapInArrow(
        lambda batches: _walk(batches, shard_conversations),
        "path binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends array<long>")


def prefix_trie(conversations: DataFrame, shard_conversations: int = SHARD_CONVERSATIONS) -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations`` (conv_id long, turns array of role and text): its nodes, and where conversations end.

    Nodes: path (a hash of the node's turns), conv_id (smallest member; with depth it is unique),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless nodes in the
    subtree, its top included) and saved_tokens (over the subtree, characters of each node's last text times
    its members but one: what storing every node once saves).
    Ends: path and ids of conversations that end there, ascending; a node's ids may take several rows, of which
    each one's ids are below the next one's.

    Null turns, roles and texts read as empty; a conversation without turns ends at the root. Rows that
    share a conv_id are one conversation, one row's turns after the other's; rows without one are left
    out. Without conversations there are no nodes. One conversation's hashes (24 bytes a turn) must fit into a task.
    """
    told = stored(_fingerprints(conversations), "conversation-turns")
    alone = told.select("conv_id", "steps", F.lit(1 << 31).alias("own_from"), F.lit(False).alias("leaf"))
    found = _shard_nodes(alone, shard_conversations).select("path", "depth", "conv_id", (F.size("ends") < F.col("n_convs")).alias("inner"))
    owners = (found.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("inner").alias("inner"))
              .groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max(~F.col("inner")).alias("leaf")))
    owned = told.join(owners, "conv_id", "left").select(
        "conv_id", "steps", F.coalesce("own_from", F.lit(1 << 31)).alias("own_from"), F.coalesce("leaf", F.lit(False)).alias("leaf"))
    parts = stored(_shard_nodes(owned, shard_conversations), "trie-parts")
    sums = [F.sum(c).alias(name) for c, name in (("n_convs", "n_convs"), ("n_children", "n_children"), ("n_leaves", "n_leaves"), ("saved", "saved_tokens"))]
    nodes = stored(parts.groupBy("path").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums), "trie-nodes")
    parents = nodes.where("n_children > 0").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, "parent", "left").select("path", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return named, parts.where("size(ends) > 0").select("path", "ends")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, digest = None, None
    for batch in batches:
        done = []
        for own, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = ",".join(map(str, ends))
            if own == path:
                digest.update(f",{text}".encode())
            else:
                if path is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = own, hashlib.sha256(text.encode())
        yield pa.record_batch([pa.array([x[k] for x in done], t) for k, t in enumerate((pa.binary(), pa.string()))], ["path", "ends_sha256"])
    if path is not None:
        yield pa.record_batch([pa.array([path]), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` with ends_sha256: SHA-256 of the ids of conversations that end there, ascending and comma-joined.

    The ids of a node pass through one task as a stream, so their number is not limited by memory.
    """
    streamed = ends.repartition("path").sortWithinPartitions("path", F.col("ends")[0]).mapInArrow(_digests, "path binary, ends_sha256 string")
    return nodes.join(streamed, "path", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
