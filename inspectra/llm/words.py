"""Hashes of words, computed for many texts at once inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .common import SPACES

CHUNK = 1 << 21  # bytes of text hashed together

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACES])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts and where each begins and ends; null texts are empty."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)), at


def hashed_words(texts: pa.Array, chunk: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word hashes, bounds) for runs of whole texts of about ``chunk`` bytes.

    Text ``first + i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``. Words are
    runs of characters other than white space, with A-Z taken as a-z. A word's
    hash is the polynomial of its bytes, got from one prefix sum over all texts.
    """
    data, at = _bytes(texts)
    first, up, down = 0, _powers(_BASE, 1), _powers(_INVERSE, 1)
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + chunk, "right")) - 1)
        text = data[at[first]:at[last]]
        bounds = at[first:last + 1] - at[first]
        if len(up) <= len(text):
            up, down = _powers(_BASE, len(text) + 1), _powers(_INVERSE, len(text) + 1)
        word = ~_SPACE[text]
        new = np.zeros(len(text) + 1, bool)  # a text's first byte begins a word, even right after another text
        new[bounds] = True
        starts = np.flatnonzero(word & (new[:-1] | np.r_[True, ~word[:-1]]))
        ends = np.flatnonzero(word & (new[1:] | np.r_[~word[1:], True])) + 1
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE[text] * up[:len(text)], out=total[1:])
        yield first, mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, bounds)
        first = last


def pieces(texts: pa.Array, marks: str) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at every one of these ASCII characters, and the text that each piece comes from."""
    data, at = _bytes(texts)
    data, at = data[at[0]:at[-1]], at - at[0]
    mark = np.isin(np.arange(256), [ord(c) for c in marks])[data]
    ends = np.sort(np.r_[at, np.flatnonzero(mark) + 1])
    data = np.where(mark, np.uint8(32), data)
    of = np.minimum(np.searchsorted(at, ends[:-1], "right") - 1, len(texts) - 1)
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)]), of
