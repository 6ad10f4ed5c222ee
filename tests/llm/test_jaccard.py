"""Tests for the Jaccard similarity join against brute force. All texts are synthetic."""

import random
from fractions import Fraction

import numpy as np
import pytest

from reelrank.llm import jaccard, queries, queries_sql
from reelrank.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from reelrank.llm.kernels import shingles
from reelrank.session import configured
from tests.helpers import PARTITIONED_PLANS_CONF
from tests.llm import brute_force
from tests.llm.helpers import (
    assert_matches_sql,
    sort_rows,
    prose,
    table,
    spy_on_tally_row_counts,
    with_extra_columns,
    generate_words,
)


def _generate_near_duplicates(seed, count):
    """Generate clusters and chains of distinct texts by applying small edits to earlier ones."""
    rng = random.Random(seed)
    texts = [generate_words(size, size) for size in (2, 6, 20, 45, 46, 90)]
    while len(texts) < count:
        edited = list(rng.choice(texts[:6] if rng.random() < 0.4 else texts))
        for _ in range(rng.choice([1, 1, 2, 4])):
            start = rng.randrange(len(edited) + 1)
            edited[start : start + rng.randrange(3)] = generate_words(
                rng.randrange(4), rng.randrange(3)
            )
        if edited not in texts:
            texts.append(edited)
    return dict(zip(rng.sample(range(-500, 500), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("n", "threshold", "tile_rows"), [(3, "0.9", 256), (5, "0.8", 3), (1, "0.6", 4)]
)
def test_components_match_brute_force(spark, n, threshold, tile_rows):
    texts = _generate_near_duplicates(n, 260)
    components = similarity_components(
        table(spark, texts.items()), n, float(threshold), tile_rows
    )
    assert sort_rows(components) == sort_rows(
        brute_force.find_connected_components(texts, n, threshold)
    )


def test_partitioned_plan_matches_brute_force(spark):
    texts = _generate_near_duplicates(0, 60)
    with configured(spark, PARTITIONED_PLANS_CONF):
        components = similarity_components(
            table(spark, texts.items()), 2, 0.8, tile_rows=3
        )
        assert sort_rows(components) == sort_rows(
            brute_force.find_connected_components(texts, 2, "0.8")
        )


def test_finds_all_pairs_without_expanding_exact_duplicates(spark):
    texts = _generate_near_duplicates(7, 200)
    longest_id = max(texts, key=lambda doc_id: len(texts[doc_id]))
    pairs, members = find_similar_pairs(
        table(spark, [*texts.items(), (900, texts[longest_id])]), 2, 0.75, 5
    )
    expected = brute_force.similar_pairs(texts, 2, "0.75")
    assert sort_rows(pairs) == sort_rows(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert sort_rows(members.filter("doc_id != node").select("doc_id", "node")) == [
        (900, longest_id)
    ]


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 60_000)
    words = generate_words(2, 12)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, " \t"),
        (5, "One two"),
        (6, "one\x0bTWO "),
    ]
    rows += [(7, "É"), (8, "é"), (None, "One two"), (None, "alone")]
    rows += [(9, long_text), (9, long_text), (10, long_text[700:])]
    rows += [
        (11, " ".join(words)),
        (12, " ".join(words[:11])),
        (13, " ".join(words[:10])),
    ]
    docs = with_extra_columns(
        table(spark, rows), "node digest component_id n_shingles first"
    )
    assert sort_rows(similarity_components(docs, 3, 0.9)) == sort_rows(
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (5, 1, 5),
            (6, 1, 5),
            (7, 1, 7),
            (8, 1, 8),
        ]
        + [
            (None, 1, None),
            (None, 1, None),
            (9, 59_998, 9),
            (9, 59_998, 9),
            (10, 59_898, 9),
        ]
        + [(11, 10, 11), (12, 9, 11), (13, 8, 13)]
    )
    assert sort_rows(drop_near_duplicates(docs, 3, 0.9)) == sort_rows(
        row for row in docs.collect() if row.doc_id not in (6, 10, 12)
    )
    assert similarity_components(docs.limit(0)).count() == 0
    assert sort_rows(similarity_components(table(spark, [(1, None)]))) == [(1, 0, 1)]


def test_duplicate_rows_are_shingled_once(spark, monkeypatch):
    row_counts = spy_on_tally_row_counts(monkeypatch, jaccard)
    text = prose(1, 40)
    rows = 100 * [(2, text), (3, text), (None, prose(2, 40))] + [(1, f"{text} end")]
    expected = 100 * [(2, 36, 1), (3, 36, 1), (None, 36, None)] + [(1, 37, 1)]
    assert sort_rows(similarity_components(table(spark, rows))) == sort_rows(expected)
    assert row_counts == [3]


def test_bitmap_filter_and_existing_edges_prune_most_intersections(monkeypatch):
    rng = np.random.default_rng(0)
    calls = []
    original_overlap = shingles.overlap
    monkeypatch.setattr(
        shingles, "overlap", lambda *args: calls.append(1) or original_overlap(*args)
    )
    shingle_sets = rng.integers(2**63, size=(100, 200), dtype=np.uint64)
    shingle_sets[:50, 2:] = shingle_sets[0, 2:]
    all_rows_mask = np.ones(100, bool)
    tile = shingles.Tile(
        np.sort(shingle_sets),
        np.full(100, 200),
        all_rows_mask,
        all_rows_mask,
        np.arange(100),
    )
    assert len(list(tile.links(Fraction("0.9"), spanning=True))) == len(calls) == 49


def test_query_matches_reference_sql(spark, site_dir):
    result = queries.near_duplicate_components(spark, site_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_COMPONENTS, site_dir)
