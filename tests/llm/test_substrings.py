"""Repeated sentence runs against a brute-force version on small rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from aptirisk.llm import bytetext, substrings


def plain_runs(text: str | None) -> list[str]:
    """Runs of at least 3 sentences and 20 words that are the shortest from their start or to their end, as lower-case words joined by spaces."""
    sentences = [s.split() for line in (text or "").split("\n") for s in re.findall(r"(?:\S+\s+)*?\S*[.!?](?=\s|$)|\S.*$", line)]
    words = [w.lower() for s in sentences for w in s]
    if len(sentences) < 3:
        return [" ".join(words)] if len(words) >= 20 else []
    valid = [(k, end) for k in range(len(sentences)) for end in range(k + 3, len(sentences) + 1) if sum(map(len, sentences[k:end])) >= 20]
    shortest = [(k, end) for k, end in valid if (k, end - 1) not in valid or (k + 1, end) not in valid]
    return [" ".join(w for s in sentences[k:end] for w in s).lower() for k, end in shortest]


def sentences(rng: np.random.Generator, n: int) -> str:
    return " ".join(" ".join(f"w{x}" for x in rng.integers(0, 900, rng.integers(1, 12))).capitalize() + rng.choice([".", "!", "?", ".\n"]) for _ in range(n))


def test_runs_equal_the_plain_definition(monkeypatch):
    monkeypatch.setattr(substrings, "DIVIDE_ONE_IN", 1 << 62)
    rng = np.random.default_rng(4)
    texts = [sentences(rng, n) for n in (0, 1, 2, 3, 9, 30)] + [None, "", "\n\n", "no end of sentence " * 9, "Ends. With\n a line\n" * 12]
    hashes, begin, end, first = substrings.runs(pa.array(texts), 3, 20)
    data = "".join(t or "" for t in texts).encode()
    got = [[" ".join(data[a:b].decode().split()).lower() for a, b in zip(begin[x:y], end[x:y])] for x, y in zip(first[:-1], first[1:])]
    assert got == [plain_runs(t) for t in texts]
    spoken = [r for own in got for r in own]
    assert len(set(hashes.tolist())) == len(set(spoken))


def test_only_the_first_occurrence_stays(spark):
    rng = np.random.default_rng(8)
    passage = " ".join(f"p{x}" for x in rng.integers(0, 5000, 70)) + "."
    clean = [sentences(rng, 20) for _ in range(6)]
    holders = [sentences(rng, 9) + "\n" + passage + "\n" + sentences(rng, 9) for _ in range(4)]
    rows = [(k, t, 1) for k, t in enumerate(clean + holders)]
    rows += [(20, holders[0], 1), (20, holders[0], 1), (21, None, 1), (22, "", 1), (None, clean[0], 1), (None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = substrings.remove_repeats(docs)
    assert got.columns == docs.columns and got.count() == len(rows)
    by_id = {r.doc_id: r.text for r in got.where("doc_id is not null").collect()}
    assert all(by_id[k] == t for k, t in enumerate(clean)) and by_id[6] == holders[0]
    middle = " ".join(passage.split()[20:50])
    for k in (7, 8, 9):
        assert middle not in by_id[k]
        kept = by_id[k].split()
        assert len(kept) < len(holders[k - 6].split()) - 45
        assert " ".join(holders[k - 6].split()[:20]) in " ".join(kept)
    assert len(by_id[20].split()) < 12 and by_id[21] is None and by_id[22] == ""
    assert all(not r.text or len(r.text.split()) < 25 for r in got.where("doc_id is null").collect())
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_nothing_is_left_of_a_full_copy(spark):
    rng = np.random.default_rng(5)
    texts = [sentences(rng, n) + " The end. Yes." for n in range(9, 60)] + ["one long line of few words " * 5, "First half " * 6 + ".\n" + "second half " * 6]
    docs = spark.createDataFrame([(k + 1000 * copy, t) for copy in range(3) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in substrings.remove_repeats(docs).collect()}
    assert [got[k] for k in range(len(texts))] == texts
    assert {t for k, t in got.items() if k >= 1000} == {""}


def test_report_counts_what_went(spark):
    rng = np.random.default_rng(9)
    text = sentences(rng, 30)
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    got = {r.doc_id: r for r in substrings.remove_repeats(docs, report=True).collect()}
    assert got[1].n_words_cut == 0 and got[1].text == text
    assert got[2].n_words_cut + len(got[2].text.split()) == len(text.split())


def test_many_rows_without_an_id_and_texts_that_share_one(spark):
    """Rows without an id are told apart by their whole text, and so are two texts of one id."""
    rng = np.random.default_rng(12)
    alone = [sentences(rng, 12) for _ in range(1000)]
    shared = [sentences(rng, 12) for _ in range(2)]
    rows = [(None, t) for t in alone] + [(None, alone[k] + "\n" + alone[k + 1]) for k in range(0, 200, 2)] + [(None, alone[3])] * 3
    rows += [(5, shared[0]), (5, shared[1]), (6, shared[1] + "\nA new end.")]
    got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    texts = sorted((r.text for r in got.collect()))
    assert len(texts) == len(rows)
    assert all(texts.count(t) >= 1 for t in shared) and "A new end." in texts
    words = sum(len(t.split()) for t in texts)
    # Each made-up text stays once; its repeated rows are one document and stay whole, or go whole where a longer text holds it first.
    assert words <= sum(len(t.split()) for t in alone + shared + [alone[3]] * 3) + 3
    assert words >= sum(len(t.split()) for t in alone + shared)


def brute_force_cuts(docs: dict[int, str]) -> dict[int, str]:
    """Words that stay, by comparing the runs of all documents in order; sentences end as the plain definition says."""
    seen, out = set(), {}
    for key in sorted(docs):
        ends = [s.split() for line in docs[key].split("\n") for s in re.findall(r"(?:\S+\s+)*?\S*[.!?](?=\s|$)|\S.*$", line)]
        words = [w for s in ends for w in s]
        at = np.cumsum([0] + [len(s) for s in ends])
        gone, own = np.zeros(len(words), bool), []
        valid = {(a, b) for a in range(len(ends)) for b in range(a + 3, len(ends) + 1) if at[b] - at[a] >= 20}
        for a, b in sorted(x for x in valid if (x[0], x[1] - 1) not in valid or (x[0] + 1, x[1]) not in valid):
            run = " ".join(words[at[a]:at[b]]).lower()
            if run in seen:
                gone[at[a]:at[b]] = True
            seen.add(run)
        out[key] = " ".join(w for w, x in zip(words, gone) if not x)
    return out


def undivided(text: str) -> str:
    """Text without the words after which a long sentence is divided."""
    data, offsets = bytetext.buffer_of(pa.array([text]))
    starts, ends, _ = bytetext.spans(data, offsets, bytetext.NOT_WHITESPACE)
    hashes = bytetext.span_hashes(data, starts, ends, bytetext.LOWER_VALUES)
    return " ".join(w for w, h in zip(text.split(), hashes.tolist()) if h % substrings.DIVIDE_ONE_IN or w[-1] in ".!?")


def test_what_is_cut_equals_brute_force(spark):
    rng = np.random.default_rng(13)
    parts = [undivided(sentences(rng, int(n))) for n in rng.integers(1, 8, 40)]
    docs = {int(k): "\n".join(parts[x] for x in rng.integers(0, 40, rng.integers(1, 9))) for k in rng.permutation(80)}
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    places = substrings._places(rows, 3, 20)
    assert places.where("known").count() > 0
    got = {r.doc_id: " ".join(r.text.split()) for r in substrings.remove_repeats(rows).collect()}
    assert got == brute_force_cuts(docs)
