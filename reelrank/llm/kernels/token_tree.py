"""Byte-pair encoding (BPE) as a tree reduction over the monoid of encodings.

A token pair is *stable* if encoding its concatenated bytes returns the same two tokens. A token
sequence is the encoding of its bytes if and only if every adjacent pair is stable, because the
first merge across a token boundary would also occur when encoding that pair alone. Two encodings
can therefore be joined by re-encoding a window around their boundary. Once both ends of the window
form stable pairs with their neighbors, the tokens outside it are guaranteed not to change.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import lru_cache

Tokens = tuple[int, ...]

_CACHE_SIZE = 1 << 17
_MAX_CACHED_LENGTH = 32


class TokenTree:
    """BPE encoder for byte strings. ``ranks`` gives each token's id and merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._reduce_short = lru_cache(_CACHE_SIZE)(self._reduce)
        self._seam = lru_cache(_CACHE_SIZE)(self._encode_anew)

    def encode(self, word: bytes) -> Tokens:
        """Encode one word. A word in the vocabulary maps directly to a single token."""
        rank = self._ranks.get(word)
        return self._reduce(word) if rank is None else (rank,)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        if not left or not right:
            return left + right
        window = self._seam(left[-1], right[0])
        if window == (left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            prefix, suffix = left[:-n_left], right[n_right:]
            if prefix and not self._stay_apart(prefix[-1], window[0]):
                n_left *= 2
            elif suffix and not self._stay_apart(window[-1], suffix[0]):
                n_right *= 2
            else:
                return prefix + window + suffix
            encode = self._seam if n_left + n_right <= 4 else self._encode_anew
            window = encode(*left[-n_left:], *right[:n_right])

    def _reduce(self, data: bytes) -> Tokens:
        if len(data) <= 1:
            return (self._ranks[data],) if data else ()
        middle = len(data) // 2
        reduce = self._reduce_short if middle < _MAX_CACHED_LENGTH else self._reduce
        return self.join(reduce(data[:middle]), reduce(data[middle:]))

    def _stay_apart(self, left: int, right: int) -> bool:
        return self._seam(left, right) == (left, right)

    def _encode_anew(self, *tokens: int) -> Tokens:
        """Re-encode from bytes by repeatedly merging the lowest-ranked pair (leftmost on ties)."""
        data = b"".join([self._bytes_of[token] for token in tokens])
        get_rank = self._ranks.get
        size = len(data)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )
