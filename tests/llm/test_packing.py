"""Packed sequences hold every document whole, without gaps, and waste little."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from aptirisk.llm import packing
from aptirisk.llm.tokens import read_vocabulary

TEXTS = [None, "", "one", "one two three " * 30, "x y " * 63 + "x", "a b c d e f g " * 9, "word " * 31, "word " * 32, "é"]


def test_every_document_is_whole_and_sequences_have_no_gaps(spark):
    rows = [(k // 2, t, "x") for k, t in enumerate(TEXTS * 5)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    got = packing.pack(docs, read_vocabulary(), capacity=64).collect()
    tokenizer = Tokenizer.from_str(read_vocabulary())
    wanted = sorted((i is None, i or 0, tuple(tokenizer.encode(t or "").ids + [0])) for i, t, _ in rows)
    sequences = defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length <= 64 and (r.length == 64 or r.piece == 0)
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = 0
        for offset, length in sorted(own):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got if r.piece == 0) == [w[:2] for w in wanted]
    assert sum(r.length for r in got) == sum(len(w[2]) for w in wanted)
    firsts = {(r.start, bytes(r.ids)) for r in got}
    for _, _, ids in wanted:
        at = 0
        while at < len(ids):
            size = (len(ids) - at) % 64 or 64
            assert (at, np.array(ids[at:at + size], "<u4").tobytes()) in firsts
            at += size
    assert packing.pack(docs.limit(0), read_vocabulary(), 64).count() == 0


def test_plan_places_each_piece_once_and_nearly_fills_sequences():
    rng = np.random.default_rng(2)
    count = np.bincount(np.minimum(rng.lognormal(5.5, 1.2, 30000).astype(int) + 1, 2048), minlength=2049)
    rows = packing.plan(count, 2048)
    used, total = defaultdict(int), 0
    for k, (length, rank, sequence, _) in enumerate(rows):
        last = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] == length else count[length]
        for s in range(sequence, sequence + last - rank):
            used[s] += length
        total += last - rank
    assert total == count.sum() and max(used.values()) <= 2048
    assert len(used) <= 1.002 * (count * np.arange(2049)).sum() / 2048 + 1
