"""Words and word shingles of a whole text column as 64-bit codes.

The texts of an Arrow column lie end to end in one buffer. Working on that
buffer finds every word and hashes it without a Python step per word, so a
task tokenises text at memory speed. Two different words get the same code with
a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
# Bytes hashed at once; bounds the working memory of a task, not the length of a text.
_WINDOW = 1 << 15
# Text bytes handled together; a longer single text is handled alone.
CHUNK_BYTES = 4 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words are runs of bytes that are not ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes evenly (one-to-one)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_LETTERS = mix(np.arange(1, 257, dtype=U))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U)
    out[:1] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_MULTIPLIER, _WINDOW), _powers(_INVERSE, _WINDOW)


class Words(NamedTuple):
    """All words of some texts, in order: text number, byte range and code of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    data: np.ndarray
    n_texts: int


def row_ranges(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose ``sizes`` add up to at most ``limit``, or a single row."""
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of at most ``limit`` text bytes, or a single row."""
    yield from row_ranges(batch, pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), limit)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each begins and ends; null counts as empty."""
    whole = pc.fill_null(column, "").cast(pa.large_binary())
    _, ends, data = whole.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
    if data is None or not len(whole):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(whole) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(column: pa.Array, letters: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Words (longest runs of the bytes flagged in ``letters``), by default with A-Z lower-cased."""
    data, bounds = text_buffer(column)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = letters[data]
    step = np.diff(inside)
    # A text's edge also ends a word, though the next text's first word may follow at once.
    edges = np.unique(bounds[1:-1])
    edges = edges[(edges > 0) & (edges < len(data))]
    joined = edges[(inside[edges] == 1) & (inside[edges + 1] == 1)]
    start = np.flatnonzero(step == 1)
    end = np.flatnonzero(step == -1)
    if len(joined):
        start, end = np.sort(np.concatenate([start, joined])), np.sort(np.concatenate([end, joined]))
    text = np.searchsorted(bounds[1:], start, side="right")
    return Words(text, start, end, range_codes(data, start, end), data, len(column))


def range_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from running sums over windows of the buffer."""
    out, i = np.empty(len(start), dtype=U), 0
    while i < len(start):
        a = start[i]
        j = max(i + 1, int(np.searchsorted(end, a + _WINDOW, side="right")))
        n = int(end[j - 1] - a)
        up, down = (_UP[:n], _DOWN[:n]) if n <= _WINDOW else (_powers(_MULTIPLIER, n), _powers(_INVERSE, n))
        sums = np.zeros(n + 1, dtype=U)
        np.cumsum(_LETTERS[data[a : a + n]] * up, out=sums[1:])
        s, e = start[i:j] - a, end[i:j] - a
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def _fold(codes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    out = np.full(len(first), width, dtype=U)
    for k in range(width):
        out = mix(out * U(_MULTIPLIER) + codes[first + k])
    return out


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct codes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    words = find_words(column)
    counts = np.bincount(words.text, minlength=words.n_texts)
    ends = np.cumsum(counts)
    whole = np.arange(max(0, len(words.code) - width + 1))
    codes = _fold(words.code, whole, width)
    for n, to in zip(counts.tolist(), ends.tolist(), strict=True):
        if n >= width:
            found = np.sort(codes[to - n : to - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif n:
            yield _fold(words.code, np.array([to - n]), n)
        else:
            yield codes[:0]


def joined_bytes(data: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The byte ranges of ``data``, end to end."""
    ends = np.cumsum(lengths)
    return data[np.repeat(start - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as one Arrow binary column."""
    bounds = np.append(0, np.cumsum(end - start)).astype(np.int64)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(joined_bytes(data, start, end - start))]
    return pa.Array.from_buffers(pa.large_binary(), len(start), buffers).cast(pa.binary())
