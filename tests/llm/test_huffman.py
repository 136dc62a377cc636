"""Huffman-coded token files: exact round trips and code laws."""

from __future__ import annotations

import heapq

import numpy as np
import pytest
from tokenizers import Tokenizer

from aptirisk.llm import huffman
from aptirisk.llm.tokens import read_vocabulary


def unlimited_cost(counts: np.ndarray) -> int:
    heap, total = sorted(counts[counts > 0].tolist()), 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    return total


@pytest.mark.parametrize("n", [1, 2, 3, 50, 50_000])
def test_code_is_complete_short_and_decodes(n):
    rng = np.random.default_rng(n)
    counts = np.zeros(n + 5, np.int64)
    counts[:n] = rng.zipf(1.3, n).clip(1, 10**9)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.LONGEST and (lengths[counts == 0] == 0).all() and (lengths[counts > 0] > 0).all()
    if n > 1:
        assert (2.0 ** -lengths[lengths > 0].astype(float)).sum() == 1
        assert (counts * lengths).sum() >= unlimited_cost(counts)
    if n == 50:
        assert huffman.code_lengths(np.ones(64, np.int64)).tolist() == [6] * 64
    ids = rng.choice(n, 3 * huffman.BLOCK + 77).astype(np.uint32)
    blocks = [huffman.encode_block(ids[k:k + huffman.BLOCK], huffman.codes(lengths), lengths) for k in range(0, len(ids), huffman.BLOCK)]
    payload, bits = np.frombuffer(b"".join(b for b, _ in blocks), np.uint8), np.concatenate([b for _, b in blocks])
    table, sizes = huffman.decoding_table(lengths), np.array([len(b) for b, _ in blocks])
    assert (huffman.decode_blocks(payload, sizes, bits, len(ids), table) == ids).all()
    second = slice(sizes[0], sizes[0] + sizes[1])
    per_block = huffman.BLOCK // huffman.SEGMENT
    alone = huffman.decode_blocks(payload[second], sizes[1:2], bits[per_block:2 * per_block], huffman.BLOCK, table)
    assert (alone == ids[huffman.BLOCK:2 * huffman.BLOCK]).all()


def test_files_give_back_every_document_in_order(spark, tmp_path):
    texts = [None, "", "one two", "a b c " * 40_000, "é漢😀", "same", "same"]
    rows = [(97 - k, t, "x") for k, t in enumerate(texts * 3)] + [(5, "repeated id", "x"), (5, "another text", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    huffman.write_token_files(docs, f"{tmp_path}/ids", read_vocabulary())
    got = huffman.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    tokenizer = Tokenizer.from_str(read_vocabulary())
    assert [r.doc_id for r in got] == [None, *sorted(i for i, _, _ in rows if i is not None)]
    at = 0
    for r in got:
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    wanted = sorted((str(i), np.array(tokenizer.encode(t or "").ids + [0], "<u4").tobytes()) for i, t, _ in rows)
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in got) == wanted


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    huffman.write_token_files(docs, f"{tmp_path}/none", read_vocabulary())
    assert huffman.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_too_many_ids_are_refused_before_anything_is_written():
    with pytest.raises(ValueError, match="300000 ids"):
        huffman.code_lengths(np.ones(300_000, np.int64))
