"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from aptirisk.llm import conversations as C


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes as tuples, from the definition."""
    members: dict[tuple, list[int]] = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    out = set()
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(k) for k in sorted(own) if len(conversations[k]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def built(conversations, **settings: int) -> list[tuple]:
    return [tuple(r) for r in C.with_end_digests(*C.prefix_trie(conversations, **settings)).select(*COLUMNS).collect()]


@pytest.mark.parametrize("shard", [2048, 7])
def test_trie_equals_the_plain_one(spark, shard):
    """Made-up chats with few different turns, so that many share their start; small shards split every node."""
    rng = np.random.default_rng(2)
    chats = {int(k): [("user" if i % 2 else "assistant", "né" * int(x)) for i, x in enumerate(rng.integers(0, 3, rng.integers(0, 7)))] for k in rng.permutation(150)}
    chats |= {k: [("user", "same"), ("assistant", "answer")] for k in range(200, 240)} | {500: [("user", str(k)) for k in range(300)], -3: []}
    rows = spark.createDataFrame(list(chats.items()), "conv_id long, turns array<struct<role string, text string>>")
    got = built(rows.repartition(5), shard_conversations=shard)
    assert len(got) == len(set(got)) and set(got) == plain_trie(chats)


def test_turn_rows_with_gaps_and_repeats(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", None), (1, None, None, "first"), (2, 5, "user", "x"), (2, 5, "user", "x"), (None, 0, "user", "x"), (3, 1, "userx", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as path", "2 as turns")
    gathered = C.from_turns(turns)
    chats = {r.conv_id: [tuple(t) for t in r.turns] for r in gathered.collect()}
    assert chats == {1: [("", "first"), ("user", ""), ("assistant", "b")], 2: [("user", "x"), ("user", "x")], 3: [("userx", "")]}
    assert set(built(gathered)) == plain_trie(chats)
    assert built(gathered.limit(0)) == []


def test_rows_of_one_conversation_are_joined(spark):
    parts = [(1, [("user", "a")]), (1, [("user", "a")]), (1, None), (2, [("user", "a"), (None, None)]), (None, [("user", "a")])]
    rows = spark.createDataFrame(parts, "conv_id long, turns array<struct<role string, text string>>")
    assert set(built(rows)) == plain_trie({1: [("user", "a")] * 2, 2: [("user", "a"), ("", "")]})
