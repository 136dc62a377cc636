"""Cut and remembered pieces give the same ids as the tokenizer on whole texts."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aptirisk.llm import tokens

ENCODER = tokens.TextEncoder(tokens.read_vocabulary())
PIECES = st.sampled_from(["a", "Word", "é", "'", "'s", "'ll", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "7", "12", ".", ",", "!?", "漢", "😀", "<|endoftext|>", "\r\n"])


@given(st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=14).map("".join), st.text(max_size=12)), max_size=6))
@settings(max_examples=1500, deadline=None)
def test_ids_equal_those_of_whole_texts(texts):
    ids, first = ENCODER.encode(texts)
    got = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    assert got == [ENCODER.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_forgetting_changes_nothing(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 20)
    own = tokens.TextEncoder(tokens.read_vocabulary())
    texts = [f"the word of {k} é, and  the\n other{k} word. of all" for k in range(60)]
    for k in range(0, 60, 4):
        ids, first = own.encode(texts[k:k + 4])
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [own.tokenizer.encode(t).ids for t in texts[k:k + 4]]
    assert own.known < 60


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_other_tokenizers_encode_whole_texts(name):
    other = tokens.TextEncoder(tokens.read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/{name}"))
    ids, first = other.encode(["Two words", None, "x"])
    assert not other.separable and first.tolist() == [0, 2, 2, 3] and len(ids) == 3
