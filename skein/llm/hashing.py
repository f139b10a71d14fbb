"""Hashes of all words of a text at once, in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Odd numbers to multiply with: the base of the hash, one that mixes, and spare ones.
BASE, _MIX, *KEYS = (_RANDOM.integers(1, 1 << 63, 5, np.uint64) * np.uint64(8) + np.uint64(5)).tolist()
_INVERSE = pow(BASE, -1, 1 << 64)


def _powers(size: int, known: dict[str, np.ndarray] = {}) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash's base and of its inverse, kept for the next text."""
    if not known or len(known["up"]) < size:
        for name, base in (("up", BASE), ("down", _INVERSE)):
            factors = np.full(max(size, 1 << 16), base, np.uint64)
            factors[0] = 1
            known[name] = np.cumprod(factors)
    return known["up"], known["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the values over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MIX)
    return values ^ (values >> np.uint64(29))


def word_hashes(text: bytes, stems: tuple[int, ...] = ()) -> np.ndarray:
    """The hash of each word between blanks, and of its first bytes for each of ``stems``.

    One row for each word: the word, then its beginnings.
    """
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(raw == 32, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[:len(raw)])])
    columns = [(sums[ends] - sums[starts]) * down[starts]]
    for n in stems:
        columns.append((sums[np.minimum(starts + n, ends)] - sums[starts]) * down[starts] + np.uint64(n))
    return mixed(np.stack(columns, axis=1))


def run_hashes(raw: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving the hashes of many runs ``raw[start:end]`` of bytes at once."""
    up, down = _powers(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[:len(raw)])])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * down[starts])
