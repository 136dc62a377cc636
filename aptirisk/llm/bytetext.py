"""Whole-batch text kernels over the UTF-8 bytes of an Arrow string column.

Documents are scanned as one byte buffer with document offsets. Word, line and
window hashes come from prefix sums, so the cost is a few array passes per byte and
memory stays a small multiple of ``CHUNK`` whatever the length of a document.
Hashes are 64 bits wide; callers that need certainty compare the text of a hit.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LIBRARY = ctypes.CDLL(None)

CHUNK = 1 << 16  # bytes hashed at a time
SLICE_BYTES = 2 << 20  # text handed to a kernel at a time

_rng = np.random.default_rng(20240229)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_ONE = np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, CHUNK + 1), _powers(_INVERSE, CHUNK + 1)

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_WHITESPACE = ~WHITESPACE
#: Digits, letters and everything outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
LOWER_VALUES = BYTE_VALUES[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``size`` bytes of text (or one longer document).

    At the end, memory kept for reuse goes back to the system: the worker may live on, for other tasks.
    """
    for batch in batches:
        _, offsets = buffer_of(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBRARY, "malloc_trim"):  # where the system's C library can do it
        _LIBRARY.malloc_trim(0)


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and each document's offsets; null reads as empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes of class ``inside`` within each document.

    Returns starts, ends and, per document, the index of its first run (one more entry than documents).
    """
    mask = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1] | edge[1:-1]
    last[:-1] &= ~mask[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span; starts and ends each ascend.

    ``table`` maps small codes (bytes) to 64-bit values; without it ``values`` are 64-bit already.
    """
    out = np.zeros(len(starts), np.uint64)  # first the sum before the start, then that of the span
    inverses = np.empty(len(starts), np.uint64)
    grid = np.arange(0, len(values) + CHUNK + 1, CHUNK)
    start_cuts, end_cuts = np.searchsorted(starts, grid), np.searchsorted(ends, grid)
    carry, weight, inverse = np.uint64(0), _ONE, _ONE
    running = np.zeros(CHUNK + 1, np.uint64)
    with np.errstate(over="ignore"):
        for k, begin in enumerate(grid[:-1]):
            part = values[begin:begin + CHUNK]
            part = part if table is None else table[part]
            np.cumsum(part * _POWERS[:len(part)], out=running[1:len(part) + 1])
            own = slice(start_cuts[k], start_cuts[k + 1])
            at = starts[own] - begin
            out[own] -= carry + weight * running[at]
            inverses[own] = inverse * _INVERSES[at]
            own = slice(end_cuts[k], end_cuts[k + 1])
            out[own] += carry + weight * running[ends[own] - begin]
            carry = carry + weight * running[len(part)]
            weight, inverse = weight * _POWERS[CHUNK], inverse * _INVERSES[CHUNK]
        return mix(out * inverses + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``size`` consecutive words of a document, and the index of each window's first word."""
    ends = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(words)) + size <= ends)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    out = np.zeros(len(words) - size + 1, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = out * _BASE + words[k:k + len(out)]
    return mix(out[starts]), starts


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    if len(keys) < 2:
        return np.zeros(len(keys), bool)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the half-open spans."""
    change = np.bincount(starts, minlength=n + 1).astype(np.int64) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def per_document(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each document's entries."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[first])


def byte_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Documents x 256 table of byte frequencies."""
    out = np.zeros((len(offsets) - 1, 256), np.int64)
    for k in range(len(out)):
        out[k] = np.bincount(data[offsets[k]:offsets[k + 1]], minlength=256)
    return out
