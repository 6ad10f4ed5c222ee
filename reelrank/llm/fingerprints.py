"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A fingerprint is a struct of ``hashes``, the ``positions`` (zero-based, in code points) of the
corresponding k-grams, and a hex ``digest`` of both. Two texts with a common substring of
``k + window - 1`` characters are guaranteed to share a hash within it, and matches shorter than
``k`` are ignored. No shuffle is required.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)

from reelrank.llm.kernels.buffers import as_lists, code_points, flatten, iter_texts
from reelrank.llm.kernels.winnowing import Winnower


def fingerprint(text: Column | str, k: int = 20, window: int = 21) -> Column:
    """Compute the fingerprint of the full text, regardless of its length.

    Each window of k-grams contributes its minimum hash, with ties going to the rightmost. Null or
    empty text has no hashes, and text shorter than one window has exactly one.
    """

    @arrow_udf("hashes array<bigint>, positions array<int>, digest string")
    def winnow(texts: pa.Array) -> pa.Array:
        winnower = Winnower(k, window)
        fingerprints = [
            winnower.select(code_points(text))[:2] for text in iter_texts(texts)
        ]
        hashes = as_lists(*flatten([hashes for hashes, _ in fingerprints], np.int64))
        positions = as_lists(
            *flatten([positions for _, positions in fingerprints], np.int32)
        )
        digests = pa.array(
            [hashlib.sha256(b"".join(pair)).hexdigest() for pair in fingerprints]
        )
        field_names = ["hashes", "positions", "digest"]
        return pa.StructArray.from_arrays([hashes, positions, digests], field_names)

    return winnow(text)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left_hashes = left["hashes"]
    right_hashes = right["hashes"]
    intersection = array_intersect(left_hashes, right_hashes)
    union = array_union(left_hashes, right_hashes)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the positions in ``left`` whose hashes also occur in ``right``, in ascending order."""

    @arrow_udf("array<int>")
    def locate(
        positions: pa.Array, left_hashes: pa.Array, right_hashes: pa.Array
    ) -> pa.Array:
        matched_positions = [
            row_positions.values.to_numpy()[np.isin(left_row.values, right_row.values)]
            for row_positions, left_row, right_row in zip(
                positions, left_hashes, right_hashes
            )
        ]
        return as_lists(*flatten(matched_positions, np.int32))

    return locate(left["positions"], left["hashes"], right["hashes"])
