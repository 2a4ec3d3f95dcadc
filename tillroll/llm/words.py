"""Hashes of words and of runs of words, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts to hash at a time: the numbers made from their words take many times their own memory.
ROWS = 2500
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, extended as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(self.up):
            grow = lambda base: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size + size // 4, base, np.uint64))])
            self.up, self.down = grow(self.base), grow(self.inverse)
        return self.up[:size], self.down[:size]


_bytes, _words = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all their bits."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


class Words:
    """The words of some texts (runs of bytes other than space and 0x09 to 0x0D).

    ``hashes`` has one number a word, ``begin`` and ``end`` its bytes in
    ``data``, and ``first`` each text's first word, closed by their number.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        inside = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        self.data, self.begin, self.end = data, edges[::2], edges[1::2]
        up, _ = _bytes.upto(len(data) + 1)
        sums = _sums((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])
        _, down = _bytes.upto(len(data) + 1)
        self.hashes = mixed((sums[self.end] - sums[self.begin]) * down[self.begin] + (self.end - self.begin).astype(np.uint64))
        ends = np.cumsum([len(text) + 1 for text in texts])
        self.first = np.concatenate([[0], np.searchsorted(self.begin, ends)]).astype(np.int64)

    def runs(self, size: int) -> np.ndarray:
        """Hash of every ``size`` consecutive words, by its first; ends of texts are not minded."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        up, down = _words.upto(len(self.hashes) + 1)
        sums = _sums(self.hashes * up[: len(self.hashes)])
        return mixed((sums[size:] - sums[:count]) * down[:count])


def portions(texts: list[bytes], size: int = 250_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes each; a longer text is a range of its own."""
    start = total = 0
    for at, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, at
            start, total = at, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)
