"""Cutting sequences of symbols (bytes or words) into blocks of windows, the same wherever the
same content stands.

Every window of ``length`` symbols has an anchor: the least hashed gram that starts in it (the
first, if equal). Consecutive windows mostly share one, and form a block. A window that occurs in
two places has its anchor at the same offset in both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Factors of the two polynomial hashes modulo 2^64 (odd, so that they have an inverse).
FACTORS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
#: Window starts worked on at once; longer sequences are cut there, which only adds blocks.
SEGMENT = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xE9846AF9B1A615D)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xE9846AF9B1A615D)
    return x ^ x >> np.uint64(28)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``factor ** i`` and ``factor ** -i`` for i below ``n``."""
    if factor not in _POWERS or len(_POWERS[factor][0]) < n:
        both = []
        for base in (factor, pow(factor, -1, 1 << 64)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[:1] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS[factor] = tuple(both)
    return _POWERS[factor]


class Hasher:
    """Hashes of any part of a sequence, from sums over its beginning."""

    def __init__(self, values: np.ndarray, factor: int):
        self.up, down = _powers(factor, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * down[:len(values)], out=self.sums[1:])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.up[start])

    def grams(self, n: int) -> np.ndarray:
        size = len(self.sums) - n
        return mix((self.sums[n:] - self.sums[:size]) * self.up[:size])


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` consecutive keys is.

    The places' low bits replace those of the keys, so equal minima resolve to the first.
    """
    bits = np.uint64(max(1, int(len(keys)).bit_length()))
    ranked = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    span, least = 1, ranked
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        n = len(ranked) - width + 1
        least = np.minimum(least[:n], least[width - span:width - span + n])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


@dataclass
class Blocks:
    """Runs of window starts with one anchor: ``core`` is equal wherever any of the run's windows
    occurs, ``whole`` where all of them do."""

    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    core: np.ndarray
    whole: np.ndarray


def cut_blocks(values: np.ndarray, length: int, gram: int) -> Blocks:
    """The blocks of a sequence; one shorter than ``length`` has none."""
    found = []
    for first in range(0, len(values) - length + 1, SEGMENT):
        part = values[first:first + SEGMENT + length - 1]
        keys = Hasher(part, FACTORS[0]).grams(gram)
        anchors = sliding_argmin(keys, length - gram + 1)
        start = np.flatnonzero(np.diff(anchors, prepend=-1))
        end = np.append(start[1:], len(anchors))
        anchor = anchors[start]
        found.append((start + first, end - start, anchor + first, keys[anchor],
                      Hasher(part, FACTORS[1]).part(start, end - 1 + length)))
    if not found:
        found = [tuple(np.zeros(0, t) for t in ("i8", "i8", "i8", "u8", "u8"))]
    return Blocks(*map(np.concatenate, zip(*found)))


def split_block(values: np.ndarray, n: int, anchor: int, length: int, size: int) -> Blocks:
    """Pieces of one block, at most ``size`` windows each, cut at fixed distances to its anchor.

    ``values`` is the block's content, from its first window's start to its last one's end.
    """
    piece = (anchor - np.arange(n)) // size
    start = np.flatnonzero(np.diff(piece, prepend=piece[0] + 1))
    end = np.append(start[1:], n)
    last = anchor - size * piece[start]  # the last start of the piece, were it complete
    core = Hasher(values, FACTORS[0]).part(last, last - size + 1 + length)
    whole = Hasher(values, FACTORS[1]).part(start, end - 1 + length)
    return Blocks(start, end - start, np.full(len(start), anchor) - start,
                  core ^ mix(piece[start].astype(np.uint64)), whole)
