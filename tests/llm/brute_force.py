"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
from fractions import Fraction
from itertools import combinations

from reelrank.llm.columns import WORD


def sha256(data: bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(data).hexdigest()


def remove_repeated_spans(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return (id, maximal removed spans, remaining bytes) for each (id, text) row."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - min_bytes + 1):
            min_rank_by_window.setdefault(data[start : start + min_bytes], rank)
    results = []
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if min_rank_by_window[data[start : start + min_bytes]] < rank:
                mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, masked in zip(data, mask) if not masked),
            )
        )
    return results


def shingles(text: str | None, n: int) -> set[tuple]:
    """Return the set of word n-grams in the text."""
    words = re.findall(WORD, (text or "").encode().lower().decode())
    n_starts = max(len(words) - n + 1, bool(words))
    return {tuple(words[start : start + n]) for start in range(n_starts)}


def similar_pairs(texts: dict[int, str], n: int, threshold: str) -> dict[tuple, float]:
    """Return the Jaccard similarity of each id pair that meets the threshold."""
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    pairs = {}
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if (
            intersection_size
            and Fraction(intersection_size, union_size) >= min_similarity
        ):
            pairs[left_id, right_id] = intersection_size / union_size
    return pairs


def find_connected_components(
    texts: dict[int, str], n: int, threshold: str
) -> list[tuple]:
    """Return (id, shingle count, smallest id in its component) for each document."""
    labels = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in similar_pairs(texts, n, threshold):
        low, high = sorted([labels[left_id], labels[right_id]])
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles(text, n)), labels[doc_id])
        for doc_id, text in texts.items()
    ]
