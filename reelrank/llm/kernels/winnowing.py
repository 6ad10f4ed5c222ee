"""Winnowing fingerprints: the minimum rolling k-gram hash in each sliding window."""

from __future__ import annotations

import numpy as np

from reelrank.kernels.arrays import iter_slices

# The multipliers of the SplitMix64 generator. Both are odd, so they are invertible modulo 2^64.
_BASE = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_WINDOWS_PER_STEP = 1 << 15


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing in place. The mix is bijective, so it adds no collisions."""
    hashes ^= hashes >> np.uint64(31)
    hashes *= _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    return hashes


class Winnower:
    """Selects the k-gram with the smallest hash in every ``window`` consecutive k-grams."""

    def __init__(self, k: int, window: int) -> None:
        if k < 1 or window < 1:
            raise ValueError("k and window must be at least 1")
        self.k, self.window = k, window
        max_length = _WINDOWS_PER_STEP + window + k
        self._powers = np.cumprod(np.full(max_length, _BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(max_length, pow(_BASE, -1, 1 << 64), np.uint64)
        )
        self._place_mask = np.uint64((1 << max_length.bit_length()) - 1)
        self._countdown = self._place_mask - np.arange(max_length, dtype=np.uint64)

    def select(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each selected k-gram's hash, its position and the first window that selects it.

        Ties go to the rightmost k-gram. A sequence too short for a full window is treated as a
        single window, and a sequence shorter than ``k`` as a single k-gram.
        """
        if len(symbols) == 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        k = min(self.k, len(symbols))
        window = min(self.window, len(symbols) - k + 1)
        lookahead = window + k - 2
        results, last_position = [], -1
        for chunk in iter_slices(len(symbols) - lookahead, _WINDOWS_PER_STEP):
            hashes = self.hashes(symbols[chunk.start : chunk.stop + lookahead], k)
            min_positions = self._rightmost_minima(hashes, window)
            is_new = np.empty(len(min_positions), bool)
            is_new[0] = min_positions[0] + chunk.start != last_position
            np.not_equal(min_positions[1:], min_positions[:-1], out=is_new[1:])
            (first_windows,) = is_new.nonzero()
            positions = min_positions[first_windows]
            results.append(
                (
                    hashes[positions],
                    positions + chunk.start,
                    first_windows + chunk.start,
                )
            )
            last_position = min_positions[-1] + chunk.start
        return (
            results[0]
            if len(results) == 1
            else tuple(map(np.concatenate, zip(*results)))
        )

    def hashes(self, symbols: np.ndarray, k: int) -> np.ndarray:
        """Compute the polynomial hash of every k-gram from the difference of two prefix sums."""
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.add.accumulate(symbols * self._inverses[: len(symbols)], out=prefix_sums[1:])
        hashes = prefix_sums[k:] - prefix_sums[:-k]
        hashes *= self._powers[k : len(symbols) + 1]
        hashes += np.uint64(k)
        return mix_hashes(hashes)

    def _rightmost_minima(self, hashes: np.ndarray, window: int) -> np.ndarray:
        """Return the position of the rightmost minimum hash in each window.

        Hashes are compared by their high bits; a descending index in the low bits breaks ties.
        """
        minima = (hashes & ~self._place_mask) | self._countdown[: len(hashes)]
        width = 1
        while width < window:
            stride = min(width, window - width)
            minima = np.minimum(minima[:-stride], minima[stride:])
            width += stride
        return (~minima & self._place_mask).view(np.int64)
