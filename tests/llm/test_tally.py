"""Tests for counting hashes across blocks with single-stage and multi-stage shuffles."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from reelrank import settings
from reelrank.llm.tally import BYTES_PER_HASH, map_with_tally, receiver_widths
from reelrank.session import configured
from tests.llm.helpers import sort_rows, table


def _run_tally(spark, hashes_by_row, n_blocks, with_owners):
    def extract_hashes(block):
        return [
            np.array(hashes, np.int64).view(np.uint64)
            for hashes in block["hashes"].to_pylist()
        ]

    def process_block(block, tally):
        lookup = tally.owners if with_owners else tally.counts
        results = pa.array(
            [lookup(hashes).tolist() for hashes in extract_hashes(block)],
            pa.list_(pa.int64()),
        )
        return pa.table({"row_hash": block["row_hash"], "found": results})

    df = table(spark, hashes_by_row.items(), "row_hash bigint, hashes array<bigint>")
    n_bytes = n_blocks * BYTES_PER_HASH
    schema = "row_hash bigint, found array<bigint>"
    with configured(spark, {settings.ROWS_PER_TASK: "1"}):
        return sort_rows(
            map_with_tally(
                df, n_bytes, extract_hashes, process_block, schema, with_owners
            )
        )


@pytest.mark.parametrize(
    "n_blocks", [9, 150, 2_500], ids=["direct", "one relay", "two relays"]
)
def test_counts_and_owners_are_independent_of_shuffle_count(spark, n_blocks):
    rng = random.Random(n_blocks)
    hot_hash, *hash_pool = (rng.getrandbits(64) - 2**63 for _ in range(900))
    hashes_by_row = {
        rng.getrandbits(63): [hot_hash, *rng.sample(hash_pool, 8)] for _ in range(120)
    } | {0: []}
    row_ids_by_hash = defaultdict(list)
    for row_hash, hashes in hashes_by_row.items():
        for value in hashes:
            row_ids_by_hash[value].append(row_hash >> 32)

    def compute_expected(agg_fn):
        return sort_rows(
            (row_hash, [agg_fn(row_ids_by_hash[value]) for value in values])
            for row_hash, values in hashes_by_row.items()
        )

    assert _run_tally(
        spark, hashes_by_row, n_blocks, with_owners=False
    ) == compute_expected(len)
    expected_owners = compute_expected(
        lambda row_ids: min(row_ids) if len(row_ids) > 1 else -1
    )
    assert (
        _run_tally(spark, hashes_by_row, n_blocks, with_owners=True) == expected_owners
    )


@pytest.mark.parametrize(
    ("n_buckets", "n_shuffles"),
    [(1, 1), (1_000, 1), (1_001, 2), (10**6, 2), (12_500_000, 3)],
)
def test_receiver_widths_respect_fan_out_limit(n_buckets, n_shuffles):
    widths = receiver_widths(n_buckets, fan_out=1_000)
    assert len(widths) == n_shuffles and widths[-1] == 1
    assert all(
        prev_width <= 1_000 * width
        for prev_width, width in pairwise([n_buckets, *widths])
    )
