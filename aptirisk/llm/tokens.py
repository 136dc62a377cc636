"""Token ids of whole texts, by the tokenizers library, for many documents at a time.

A byte-level BPE tokenizer never joins a character to a space that follows it, so a text
may be cut before such spaces: the ids of the pieces, in order, are those of the text.
Each distinct piece is encoded once and remembered, which saves most of the work on
running text. A tokenizer without that property encodes each text as a whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

VOCABULARY_FILE = "byte_bpe_50k.json"
REMEMBERED = 700_000  # pieces one process keeps, at most about
BETWEEN_TASKS = 250_000  # pieces above which those met only once are forgotten at the end of a task
_CUTS = re.compile(r"(?<!\s) ")
#: Latin letters, then at most one point or comma: always one or two words to a byte-level tokenizer.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+[.,]?").fullmatch


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: visible characters as themselves, the others in turn from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_LETTERS = _byte_letters()
SPACE = _LETTERS[0x20]
_ALL_BUT_LINE_ENDS = {b: c for b, c in _LETTERS.items() if b != 0x0A}


def read_vocabulary(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


class _Places(dict):
    """Numbers pieces as they are first met; ``fresh`` lists those without ids yet."""

    def __init__(self, numbers: Iterator[int]) -> None:
        self.next_number, self.fresh = numbers.__next__, []

    def __missing__(self, piece: str) -> int:
        place = self[piece] = self.next_number()
        self.fresh.append((place, piece))
        return place


class TextEncoder:
    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        parts = json.loads(vocabulary)
        before = parts.get("pre_tokenizer") or {}
        self.words = Tokenizer(self.tokenizer.model)  # for words that are cut already and written in byte letters
        self.words.pre_tokenizer = CharDelimiterSplit("\n")
        self.separable = parts.get("normalizer") is None and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
        self.starts_with_space = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts_with_space[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory."""
        self.known, self.used = 0, 0
        numbers = count()
        self.inner, self.heads = _Places(numbers), _Places(numbers)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.begin, self.length, self.met, self.loose = (np.zeros(1 << 18, kind) for kind in (np.int64, np.int64, np.int64, bool))

    def forget_rare(self) -> None:
        """Keep only pieces met twice or more; if those are most of them, none."""
        keep = self.met[:self.known] > 1
        if 2 * np.count_nonzero(keep) > self.known:
            self.forget()
            return
        pieces = [(piece, place) for piece, place in self.inner.items() if keep[place]]
        places = np.array([place for _, place in pieces], np.int64)
        begin, length, loose, ids = self.begin[places], self.length[places], self.loose[places], self.ids
        self.forget()
        for piece, _ in pieces:
            self.inner[piece] = self.inner.next_number()
        self.known, self.used = len(pieces), int(length.sum())
        ends = np.cumsum(length)
        self.ids = np.concatenate([ids[np.repeat(begin - ends + length, length) + np.arange(self.used)], self.ids])
        self.begin, self.length, self.loose, self.met = (np.concatenate([x, np.zeros_like(x)]) for x in (ends - length, length, loose, np.zeros(len(pieces), np.int64)))

    def rest(self) -> None:
        """End a task: the process may wait for other work, so it keeps what is worth remembering only."""
        if self.known > BETWEEN_TASKS:
            self.forget_rare()

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encode the fresh pieces: those with one leading space in one go, told apart by their first token."""
        simple, plain, joined, loose = [], [], [], []
        for place, piece in self.inner.fresh:
            kind = (simple if piece.isascii() else plain) if _PLAIN(piece) else joined if piece and " " not in piece and not piece[-1].isspace() else loose
            kind.append((place, piece))
        places, lengths, ids = [], [], []
        for pieces, tokenizer in ((simple, self.words), (plain, self.words), (joined, self.tokenizer)):
            for k in range(0, len(pieces), 2000):
                part = pieces[k:k + 2000]
                if tokenizer is self.words:
                    text = "\n ".join([piece for _, piece in part]).replace(".", "\n.").replace(",", "\n,")
                    text = " " + text
                    text = text.replace(" ", SPACE) if pieces is simple else text.encode().decode("latin-1").translate(_ALL_BUT_LINE_ENDS)
                else:
                    text = " " + " ".join([piece for _, piece in part])
                got = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
                first = np.flatnonzero(self.starts_with_space[got])
                if len(first) == len(part):
                    lengths.append(np.diff(np.append(first, len(got))))
                    ids.append(got)
                    places += [place for place, _ in part]
                else:
                    loose += part
        single = [(place, " " + piece) for place, piece in loose] + self.heads.fresh
        encoded = self._plain([piece for _, piece in single])
        places += [place for place, _ in single]
        lengths.append(np.array([len(e) for e in encoded], np.int64))
        ids.append(np.array([i for e in encoded for i in e], np.uint32))

        new, size = np.concatenate(ids), np.concatenate(lengths)
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.known + len(places) > len(self.begin):
            self.begin, self.length, self.met, self.loose = (
                np.concatenate([x, np.zeros(max(len(x), 1 << 18), x.dtype)]) for x in (self.begin, self.length, self.met, self.loose))
        self.ids[self.used:self.used + len(new)] = new
        self.begin[places], self.length[places] = self.used + np.cumsum(size) - size, size
        self.loose[[place for place, _ in loose]] = True
        self.loose[[place for place, piece in self.heads.fresh if piece[-1:].isspace()]] = True
        self.used += len(new)
        self.known += len(places)
        self.inner.fresh.clear()
        self.heads.fresh.clear()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's begin (one more entry than texts); null reads as empty."""
        if not self.separable:
            lists = self._plain([t or "" for t in texts])
            return np.array([i for x in lists for i in x], np.uint32), np.cumsum([0] + [len(x) for x in lists])
        if self.known > REMEMBERED:
            self.forget_rare()
        places, sizes = [], []
        for text in texts:
            head, *rest = (text or "").split(" ")
            places.append(self.heads[head])
            places += map(self.inner.__getitem__, rest)
            sizes.append(len(rest) + 1)
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self._learn()
        at, ends = np.array(places, np.int64), np.cumsum(sizes)
        # A piece that ends in white space before another space was cut wrongly: cut those texts with care.
        odd = self.loose[at]
        odd[ends - 1] = False
        for k in np.unique(np.searchsorted(ends, np.flatnonzero(odd), "right"))[::-1].tolist():
            head, *rest = _CUTS.split(texts[k])
            places[ends[k] - sizes[k]:ends[k]] = [self.heads[head], *map(self.inner.__getitem__, rest)]
            sizes[k] = len(rest) + 1
        if odd.any():
            self._learn()
            at, ends = np.array(places, np.int64), np.cumsum(sizes)
        self.met[:self.known] += np.bincount(at, minlength=self.known)
        length = self.length[at]
        total = np.concatenate([[0], np.cumsum(length)])
        take = np.repeat(self.begin[at] - total[:-1], length) + np.arange(total[-1])
        return self.ids[take], np.concatenate([[0], total[ends]])


_encoders: dict[int, TextEncoder] = {}


def encoder(vocabulary: str) -> TextEncoder:
    """This process's encoder for a tokenizer file's content."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]


def end_task() -> None:
    """Let this process's encoder, if it has one, forget what is not worth keeping for the next task."""
    for own in _encoders.values():
        own.rest()
