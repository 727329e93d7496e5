"""Words of many texts at once, as arrays of byte positions and hashes.

The functions work on the buffers of an Arrow column, so a task handles a
batch of texts with a few array operations instead of a loop over words.  A
word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and document offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[at[0]:at[-1]], at - at[0]


def slices(offsets: np.ndarray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about ``most_bytes`` each, to bound memory."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, min(to, n)
        at = min(to, n)


def spans(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each document's first word."""
    space = _SPACE[text]
    starts, ends = ~space, ~space
    starts[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    full = np.flatnonzero(np.diff(offsets))
    first, last = offsets[full], offsets[full + 1] - 1
    starts[first] = ~space[first]
    ends[last] = ~space[last]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray,
           ignore_case: bool = False) -> np.ndarray:
    """64-bit hash of each span: a polynomial in its bytes, read off prefix sums."""
    global _powers, _inverses
    if len(_powers) < len(text) + 1:
        steps = np.full(len(text) + 1, _STEP, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_STEP, -1, 2**64)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if ignore_case else _BYTE)[text] * _powers[:len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def hash_word(word: str) -> int:
    """The hash that :func:`hashes` gives this word."""
    text = np.frombuffer(word.encode(), np.uint8)
    return int(hashes(text, np.array([0]), np.array([len(text)]))[0])


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and each document's first run.

    A document with fewer words, but at least one, has a single run of all
    its words; one without words has none.
    """
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    where = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    left = np.repeat(count, runs)
    out = np.zeros(at[-1], np.uint64)
    for i in range(size):
        out = out * np.uint64(_STEP) + np.where(left > i, padded[where + i], np.uint64(0))
    return mix(out), at
