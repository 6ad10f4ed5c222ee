"""Word shingle hashing and Jaccard similarity search within a tile."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelrank.kernels.arrays import ArrowColumn
from reelrank.llm.kernels.buffers import flatten, sizes_to_offsets, sorted_unique
from reelrank.llm.kernels.winnowing import mix_hashes

# 64-bit golden ratio constant, the standard multiplier for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 4


def shingle_sets(texts: ArrowColumn, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``n``-word shingles.

    A text with fewer than ``n`` words produces a single shingle, or none if it has no words.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = (
        pa.chunked_array(pc.list_flatten(word_lists))
        .combine_chunks()
        .cast(pa.large_binary())
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    rows = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that short texts still form a complete shingle.
    n_words = np.bincount(rows, minlength=len(texts))
    starts = sizes_to_offsets(n_words + n)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[np.arange(len(rows)) + rows * n] = word_hashes[
        words.indices.to_numpy()[is_word]
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(n):
        hashes *= _MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    mix_hashes(hashes)
    ends = starts[:-1] + np.maximum(n_words - n + 1, n_words > 0)
    return [
        sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set as a row of uint64s, setting the bit each element hashes to."""
    values, offsets = flatten(sets, np.uint64)
    sizes = np.diff(offsets)
    width = 1 << max(int(_BITS_PER_SHINGLE * sizes.max()).bit_length() - 1, 6)
    bits = np.zeros((len(sets), width), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), values & np.uint64(width - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two sorted sets."""
    return np.count_nonzero(
        second.take(second.searchsorted(first), mode="clip") == first
    )


@dataclass
class Tile:
    """A block of sets from one size band, where each left set is compared with each right set.

    ``sets`` may omit elements that are unique to one set; ``sizes`` holds the full set sizes.
    """

    sets: Sequence[np.ndarray]
    sizes: np.ndarray
    is_left: np.ndarray
    is_right: np.ndarray
    classes: np.ndarray

    def links(
        self, threshold: Fraction, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(left, right, similarity)`` for cross-class row pairs that meet the threshold.

        Each differing bit between two bitmaps implies an element in only one of the sets, which
        gives an upper bound on the overlap before it is computed exactly. If ``spanning`` is set,
        each link merges its two classes, so a tile never yields more links than it has rows.
        """
        signatures = build_bitmaps(self.sets)
        classes = self.classes.copy()
        n_stored = np.array([len(values) for values in self.sets])
        num = threshold.numerator
        denom = threshold.numerator + threshold.denominator
        for row in np.flatnonzero(self.is_left):
            others = np.flatnonzero(self.is_right & (classes != classes[row]))
            if len(others) == 0:
                continue
            hamming = np.bitwise_count(signatures[others] ^ signatures[row]).sum(
                1, dtype=np.int64
            )
            max_overlap = (n_stored[others] + n_stored[row] - hamming) // 2
            for other in others[
                max_overlap * denom >= (self.sizes[others] + self.sizes[row]) * num
            ]:
                if classes[other] == classes[row]:
                    continue
                n_shared = overlap(self.sets[row], self.sets[other])
                total_size = self.sizes[row] + self.sizes[other]
                if n_shared * denom >= total_size * num:
                    yield row, other, n_shared / (total_size - n_shared)
                    if spanning:
                        classes[classes == classes[other]] = classes[row]
