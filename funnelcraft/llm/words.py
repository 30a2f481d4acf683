"""Words of many texts at once, as hashes in numpy arrays, for use inside tasks."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_A_TO_Z = {c: c + 32 for c in range(65, 91)}

#: What each byte counts as. Words between white space characters of ASCII; only A-Z change case.
SPACED = np.array([32 if c in b" \t\n\r\v\f" else _A_TO_Z.get(c, c) for c in range(256)], np.uint8)
#: Runs of letters and digits; every character beyond ASCII counts as a letter.
LETTERS = np.array([_A_TO_Z.get(c, c) if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


class Words(NamedTuple):
    """Words of a column of texts. ``rows[i]:rows[i + 1]`` are those of text i."""

    hashes: np.ndarray
    rows: np.ndarray
    first: np.ndarray
    last: np.ndarray
    data: np.ndarray

    def text(self, a: int, b: int) -> str:
        """Words a to b - 1, joined by single spaces."""
        return b" ".join(self.data[x:y].tobytes() for x, y in zip(self.first[a:b], self.last[a:b], strict=True)).decode()


@cache
def _constants() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    powers = lambda x: np.cumprod(np.full(_SEGMENT, x, np.uint64))
    each = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
    return each, powers(_BASE), powers(pow(_BASE, -1, 2**64))


def hashed_words(texts: pa.Array, kind: np.ndarray) -> Words:
    """Split a binary column into words by ``kind`` and hash each to 64 bits; a null text has none.

    Equal words have equal hashes in every task. The hash of a word is a difference of
    running sums over the bytes, so nothing is done word by word.
    """
    texts = pc.fill_null(texts, b"")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = kind[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]]
    edges = edges - edges[0]
    inside = np.concatenate(([False], data != 32, [False]))
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = edges[:-1][edges[1:] > edges[:-1]]
    before[filled] = False
    after[filled[1:] - 1] = False
    first = np.flatnonzero(inside[1:-1] & ~before)
    last = np.flatnonzero(inside[1:-1] & ~after) + 1
    each, powers, back = _constants()
    hashes = np.empty(len(first), np.uint64)
    a = 0
    while a < len(first):
        b = max(a + 1, int(np.searchsorted(last, first[a] + _SEGMENT, "right")))
        at, to = first[a], last[b - 1]
        if to - at > _SEGMENT:  # one word longer than a segment
            hashes[a] = xxhash.xxh64_intdigest(data[at:to].tobytes())
        else:
            sums = np.zeros(to - at + 1, np.uint64)
            np.cumsum(each[data[at:to]] * powers[: to - at], out=sums[1:])
            hashes[a:b] = (sums[last[a:b] - at] - sums[first[a:b] - at]) * back[first[a:b] - at]
        a = b
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_BASE)
    hashes ^= hashes >> np.uint64(29)
    return Words(hashes, np.searchsorted(first, edges), first, last, data)


def mixed(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring hashes."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + n]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return out
