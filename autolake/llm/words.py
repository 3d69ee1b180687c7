"""Split many texts into words and hash them with array operations, batch by batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_WORDS_AT_ONCE = 1 << 16
_BYTES_AT_ONCE = 4 << 20


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, as many as were needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)]),
                                             dtype=np.uint64) for x in (_BASE, inverse))
        return self.up[:n], self.down


_powers = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """Some consecutive texts of a batch: UTF-8 bytes, and where each text and word lies in them."""

    first: int            # index of the first text in the batch
    data: np.ndarray      # uint8
    bounds: np.ndarray    # text i is data[bounds[i]:bounds[i + 1]]
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    text: np.ndarray      # index of the text that holds each word

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one for each byte, over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def words_from(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(len(self) + 1))

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` treats A-Z as a-z."""
        out = np.empty(len(self.start), dtype=np.uint64)
        for i in range(0, len(out), _WORDS_AT_ONCE):
            start, end = self.start[i:i + _WORDS_AT_ONCE], self.end[i:i + _WORDS_AT_ONCE]
            low = start[0]
            part = self.data[low:end[-1]]
            part = (_LOWER[part] if fold_case else part).astype(np.uint64) + np.uint64(1)
            up, down = _powers(len(part) + 1)
            total = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(part * up[:-1], out=total[1:])
            out[i:i + _WORDS_AT_ONCE] = (total[end - low] - total[start - low]) * down[start - low]
        return mix(out)


def texts_of(column: pa.Array, separator: np.ndarray = _SEPARATOR, bytes_at_once: int = _BYTES_AT_ONCE) -> Iterator[Texts]:
    """Cut a string column into runs of texts of about ``bytes_at_once``; missing texts are empty.

    ``separator`` says for each byte whether it lies between words.
    """
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + bytes_at_once, side="right")) - 1)
        last = min(last, len(column))
        yield _split(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], separator)
        first = last


def _split(first: int, data: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> Texts:
    inside = np.concatenate([[False], ~separator[data], [False]])
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Texts(first, data, bounds, start, end, np.searchsorted(bounds, start, side="right") - 1)


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words inside one text; also the index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    run = hashes[:n].copy()
    for i in range(1, size):
        run = run * _STEP + hashes[i:n + i]
    first = np.flatnonzero(text[:n] == text[size - 1:])
    return mix(run[first]), first
