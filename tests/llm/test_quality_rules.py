"""Base counts against plain definitions, laws of the distance, and verdicts on odd rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from aptirisk.llm import quality_rules as rules

WORD = "[^\x20\x09-\x0D]+"


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_definitions():
    rng = np.random.default_rng(2)
    texts = [None, "", " \n\t", "é漢 😀|", "a\n a\na\n\n\na", "x y " * 30, "same line\nsame line \nsame line", "  \x1c \x85"]
    texts += ["".join(rng.choice(list("ab é#|\n\t "), 400)) for _ in range(30)] + [" ".join(f"w{x}" for x in rng.integers(0, 3, 60)) for _ in range(10)]
    m = rules.measure(pa.array(texts))
    got = list(zip(*(m[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))))
    assert got == [plain(t) for t in texts]


def test_distance_laws():
    p, q = np.array([[0.5, 0.5, 0.0]]), np.array([[0.0, 0.0, 1.0]])
    assert rules.js_distance(p, p)[0] == 0 and rules.js_distance(p, q)[0] == pytest.approx(1)
    assert rules.js_distance(p, q * 0.5 + p * 0.5)[0] == pytest.approx(rules.js_distance(q * 0.5 + p * 0.5, p)[0])


def test_verdicts(spark):
    rng = np.random.default_rng(3)
    common = "the of and to in a is that for it as was with be by on not he at are this have from".split()
    prose = [" ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice(list("aeioubcdfglm"), 6)) for _ in range(200)) + "." for _ in range(30)]
    rows = [(k, t, "en-GB" if k % 2 else None, k) for k, t in enumerate(prose)] + [(90, "%$ 12 " * 9 + " ".join(f"{x}%$" for x in range(300)), "en", 0), (91, None, "en", 0), (None, "", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept long")
    got = {r.doc_id: r for r in rules.score(docs).collect()}
    assert all(got[k].kept for k in range(30)) and not got[90].kept and not got[90].base_failed and got[91].base_failed
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(30))
    assert rules.score(docs.limit(0)).count() == 0


def plain_histograms(text: str) -> tuple[list[float], list[float]]:
    """Shares of character classes and of common words, counted one by one."""
    kinds = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\x0c", "\n", ".,;:!?'\"-()"]
    classes = [sum(c in kind for c in text) for kind in kinds] + [sum(ord(c) > 127 for c in text)]
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
    common = [words.count(w) for w in rules.VOCABULARY]
    classes, common = classes + [len(text) - sum(classes)], common + [len(words) - sum(common)]
    return [x / max(sum(classes), 1) for x in classes], [x / max(sum(common), 1) for x in common]


def plain_distance(p: list[float], q: list[float]) -> float:
    def entropy(x: list[float]) -> float:
        return -sum(v * np.log2(v) for v in x if v)

    return max(entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2, 0) ** 0.5


def test_distances_and_verdicts_equal_brute_force(spark):
    """Also for junk under a language of its own, for repeated rows and for one very long text."""
    rng = np.random.default_rng(4)
    languages = {"en": "the of and to in a is that for it".split(), "de": "der die das und in den von zu für über".split()}
    rows = []
    for k in range(60):
        language = ("en", "de")[k % 2]
        words = [rng.choice(languages[language]) if rng.random() < 0.5 else "".join(rng.choice(list("aeioubcdfgÜ"), 6)) for _ in range(rng.integers(10, 400))]
        rows.append((k, " ".join(words) + ".", language))
    junk = " ".join(f"{x}%$" for x in range(300))
    rows += [(100, junk, "zz"), (101, junk, "en"), (102, " ".join(f"number {x}" for x in range(40_000)), "en"), (103, rows[3][1], "de"), (103, rows[3][1], "de")]
    sound = {name: [plain_histograms(t) for _, t, own in rows if own == name and len(t.split()) >= 20] for name in languages}
    references = [[np.mean([h[k] for h in own], axis=0) for k in (0, 1)] for own in sound.values()]
    got = rules.score(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)).collect()
    assert len(got) == len(rows)
    texts = {key: text for key, text, _ in rows}
    for r in got:
        own = plain_histograms(texts[r.doc_id])
        by_class, by_word = (min(plain_distance(own[k], list(ref[k])) for ref in references) for k in (0, 1))
        assert (r.class_distance, r.word_distance) == (pytest.approx(by_class, abs=1e-6), pytest.approx(by_word, abs=1e-6))
        far = by_class > 0.30 and r.n_words >= 50 or by_word > 0.31 and r.n_words >= 150
        assert r.kept == (r.n_words >= 20 and not far)
    assert not any(r.kept for r in got if r.doc_id in (100, 101)) and all(r.kept for r in got if r.doc_id == 103)
