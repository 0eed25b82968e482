"""Fingerprints of word sequences, and stretches of words."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    total = np.zeros(len(word_hashes) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + word_hashes[i:len(total) + i]
    return total ^ total >> np.uint64(32)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest hash of some ``window`` neighbours, the first one on ties."""
    stretches = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(stretches.argmin(axis=1) + np.arange(len(stretches)))


def runs(same: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of every run of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= least]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches without overlaps, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out
