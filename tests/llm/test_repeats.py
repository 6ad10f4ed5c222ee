"""Tests for repeated-passage removal (substring deduplication). All texts are synthetic."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries, repeats
from reelrank.llm.kernels.burrows_wheeler import common_prefixes, suffix_array
from reelrank.llm.repeats import remove_repeats
from tests.llm.brute_force import remove_repeated_spans, sha256
from tests.llm.helpers import (
    sort_rows,
    prose,
    table,
    spy_on_tally_row_counts,
    with_extra_columns,
)


def _assert_matches_brute_force(spark, rows, min_bytes=50, **options):
    docs = with_extra_columns(table(spark, rows), "kept removed rank data start key")
    result = remove_repeats(docs, min_bytes, **options)
    assert set(result.columns) == set(docs.columns)
    assert sort_rows(result.select("doc_id", "removed", "kept")) == sort_rows(
        remove_repeated_spans(rows, min_bytes)
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab", b"ab" * 20]), min_size=1),
    st.integers(1, 60),
)
def test_lcp_array_matches_brute_force(parts, limit):
    cyclic_text = b"".join(parts)
    data = np.frombuffer(cyclic_text, np.uint8)
    suffix_order = suffix_array(data, limit)
    prefixes = [
        (cyclic_text * (limit + 1))[start : start + limit] for start in suffix_order
    ]
    assert prefixes == sorted(prefixes)
    expected = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert common_prefixes(data[suffix_order - 1], limit).tolist() == [0, *expected]


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    passage = "".join(map(str, range(10, 35)))
    rows = [(1, f"<{passage}>"), (2, f"[{passage}]"), (3, f"({passage[:49]})")]
    result = remove_repeats(table(spark, rows)).select("doc_id", "removed", "kept")
    first, _, last = (text.encode() for _, text in rows)
    assert sort_rows(result) == [(1, [], first), (2, [(1, 51)], b"[]"), (3, [], last)]


def test_handles_edge_case_rows(spark):
    text_a = prose(1, 20)
    text_b = prose(2, 20)
    long_text = prose(3, 12_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, text_a),
        (None, text_a),
    ]
    rows += [
        (5, text_a + text_a),
        (6, text_b),
        (6, text_b),
        (6, f"x{text_b}"),
        (-(2**63), "é" * 60),
    ]
    rows += [
        (7, text_a[-30:] + text_b[:30]),
        (8, "é" * 26 + "è"),
        (9, long_text),
        (10, long_text[9_000:-9]),
    ]
    _assert_matches_brute_force(
        spark, [*rows, (11, "a" * 300_000), (12, "a" * 300_000)]
    )
    _assert_matches_brute_force(spark, [])


@pytest.mark.parametrize("min_bytes", [1, 9])
def test_small_alphabet_texts_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("abc", k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    _assert_matches_brute_force(spark, rows, min_bytes)


def test_splitting_skewed_groups_preserves_all_matches(spark, any_limits):
    rng = random.Random(0)
    shared_passage = prose(0, 12)
    rows = [
        (
            doc_id,
            prose(rng.randrange(1, 40), 8)
            + shared_passage
            + prose(rng.randrange(40, 200), 8),
        )
        for doc_id in rng.sample(range(1000), 150)
    ]
    _assert_matches_brute_force(spark, rows, group_bytes=1_500)


def test_duplicate_rows_are_indexed_once(spark, monkeypatch):
    row_counts = spy_on_tally_row_counts(monkeypatch, repeats)
    text = prose(1, 20)
    _assert_matches_brute_force(
        spark, 100 * [(1, text), (2, text), (None, text)] + [(2, prose(2, 20))]
    )
    assert row_counts == [4]


def test_query_matches_brute_force_on_sample_corpus(spark, site_dir, documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in documents]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            sha256(remaining),
        )
        for (_, text), (doc_id, spans, remaining) in zip(
            rows, remove_repeated_spans(rows, 50)
        )
    ]
    assert sort_rows(queries.repeated_passages(spark, site_dir)) == sort_rows(expected)
