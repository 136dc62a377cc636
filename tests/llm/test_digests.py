"""The reports on whole tables: every column against a plain version on small made-up tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from aptirisk.llm import decontaminate, huffman, packing, simhash
from aptirisk.llm.tokens import read_vocabulary

LINE = "Every morning the old ferry crosses the wide river before the first train leaves"
DOCUMENTS = [
    (12, LINE), (3, LINE.upper()), (40, f"{LINE}, and {LINE.lower()}!"), (7, None), (8, ""), (21, "é漢😀 zwölf"), (5, "Two words"),
    (6, "two  WORDS"), (90, "short item"), (33, "word " * 5000), (34, "other words " * 1024), (1, " \n\t"),
]
BENCHMARK = [(10, LINE), (9, "the first train leaves"), (2, "short item"), (4, None), (11, "nothing of this occurs anywhere at all")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in DOCUMENTS}


def test_packed_documents(spark, tables, token_ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, tables).collect():
        assert r.ids_crc32 == zlib.crc32(token_ids[r.doc_id][r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in token_ids.items():
        own = sorted(pieces[i])
        assert [p for p, _, _ in own] == list(range(-(-len(ids) // 2048)))
        assert [s for _, s, _ in own] == np.cumsum([0] + [n for _, _, n in own])[:-1].tolist()
        assert sum(n for _, _, n in own) == len(ids) and all(n == 2048 for _, _, n in own[1:])
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist() and sum(n for _, n in own) <= 2048


def test_token_files(spark, tables, token_ids):
    wanted, start = set(), 0
    for i in sorted(token_ids):
        wanted.add((i, start, len(token_ids[i]), zlib.crc32(token_ids[i].tobytes())))
        start += len(token_ids[i])
    assert {tuple(r) for r in huffman.token_files(spark, tables).collect()} == wanted


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination(spark, tables):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    wanted = {}
    for i, text in DOCUMENTS:
        own, hit, items = words(text), set(), set()
        for item, passage in BENCHMARK:
            w = words(passage)
            size = min(10, len(w))
            windows = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    items.add(str(item))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        wanted[i] = (len(own), len(hit), len(items), digest, bool(hit))
    assert wanted[12][2] == 2 and wanted[12][3] == hashlib.sha256(b"10,9").hexdigest()  # ids are sorted as strings
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert {r.doc_id: tuple(r[c] for c in columns) for r in decontaminate.contamination(spark, tables).collect()} == wanted


def test_near_copies(spark, tables):
    def fingerprint(text):
        w = re.findall("[^\x20\x09-\x0D]+", lowered(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(len(w) - 2, min(len(w), 1)))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in DOCUMENTS}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert group[12] == 3 and group[8] == group[7] == 1
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(spark, tables).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
