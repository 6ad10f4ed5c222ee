"""Tests for winnowing fingerprints. All texts are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelrank.llm.fingerprints import fingerprint, jaccard_similarity, shared_positions
from reelrank.llm.kernels import winnowing
from reelrank.llm.kernels.buffers import code_points
from tests.llm.helpers import sort_rows, prose, table, with_extra_columns


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.text("ab\U0001f3ac", min_size=1, max_size=90),
    st.integers(1, 6),
    st.integers(1, 12),
)
def test_selects_rightmost_minimum_hash_per_window(text, k, window):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(winnowing, "_WINDOWS_PER_STEP", 7)
        winnower = winnowing.Winnower(k, window)
        selected_hashes, positions, _ = winnower.select(code_points(text))

    kgrams = [text[start : start + k] for start in range(max(len(text) - k + 1, 1))]
    hashes = [
        int(winnower.hashes(code_points(kgram), len(kgram))[0]) for kgram in kgrams
    ]
    expected = {
        min(
            range(len(kgrams))[start : start + window],
            key=lambda pos: (hashes[pos], -pos),
        )
        for start in range(max(len(kgrams) - window + 1, 1))
    }
    assert list(zip(positions, selected_hashes)) == [
        (pos, hashes[pos]) for pos in sorted(expected)
    ]


def test_locates_shared_passage_at_guarantee_threshold(spark):
    rows = [
        (prose(seed, 30) + passage + prose(seed + 100, 9), "#" * seed + passage + "#")
        for seed in range(40)
        for passage in [prose(seed + 200, 10)[:40]]
    ]
    pairs = table(spark, rows, "one string, other string")
    matches = pairs.select(
        shared_positions(fingerprint("one"), fingerprint("other"))
    ).collect()
    start = len(prose(0, 30))
    assert all(
        positions and start <= min(positions) <= max(positions) <= start + 20
        for (positions,) in matches
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text, other_text = prose(1, 400), prose(2, 400)
    rows = [
        (1, text, text),
        (2, text, text[:1400] + other_text[:1400]),
        (3, text, other_text),
    ]
    pairs = table(
        spark, [*rows, (4, None, ""), (5, "", "a")], "id int, one string, other string"
    )
    similarities = dict(
        sort_rows(
            pairs.select(
                "id", jaccard_similarity(fingerprint("one"), fingerprint("other"))
            )
        )
    )
    assert similarities == {
        1: 1.0,
        2: pytest.approx(1 / 3, abs=0.06),
        3: 0.0,
        4: 1.0,
        5: 0.0,
    }


def test_handles_edge_case_rows(spark):
    long_text = prose(3, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, long_text),
        (5, long_text[:-50]),
        (6, "a" * 100),
    ]
    docs = with_extra_columns(table(spark, rows), "hashes positions digest")
    fingerprints = [row[0] for row in docs.select(fingerprint("text")).collect()]
    assert [len(fp.hashes) for fp in fingerprints[:4]] == [0, 0, 1, 1]
    assert len({fp.digest for fp in fingerprints}) == 5
    assert np.diff([0, *fingerprints[4].positions, len(long_text) - 20]).max() <= 21
    assert fingerprints[6].positions == list(range(20, 81))
    assert docs.filter(lit(False)).select(fingerprint("text")).count() == 0
