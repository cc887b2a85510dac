"""Words of many texts at once, as 64-bit numbers that are equal for equal words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Parts words at white space only.
AT_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
#: Lower-cases A to Z and parts words at every other ASCII character that is no letter or digit.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: Bytes looked at together.
PIECE_BYTES = 1 << 17
MIXED = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15


@lru_cache(4)
def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power 0 to ``n`` modulo 2**64."""
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def piece_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of every word in ``data``, which ends with a space."""
    word = np.concatenate([[False], data != 32])
    edges = np.flatnonzero(word[1:] != word[:-1])
    begin, end = edges[::2], edges[1::2]
    room = max(PIECE_BYTES, 1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(MIXED[data] * powers(BASE, room)[: len(data)], out=sums[1:])
    codes = (sums[end] - sums[begin]) * powers(pow(BASE, -1, 1 << 64), room)[begin]
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return begin, codes ^ (codes >> np.uint64(29))


def word_codes(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words of the texts, and where in them each text starts, closed by their total."""
    clean = b" ".join([*texts, b""]).translate(table)
    starts, codes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(clean):
        stop = (clean.rfind(b" ", at, at + PIECE_BYTES) + 1) or (clean.index(b" ", at) + 1)
        begin, found = piece_codes(np.frombuffer(clean, np.uint8, stop - at, at))
        starts.append(begin + at)
        codes.append(found)
        at = stop
    first = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.concatenate(codes), np.searchsorted(np.concatenate(starts), first)
