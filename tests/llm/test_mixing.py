"""Tests for mixing sources to target weights. All texts are synthetic."""

import math
import re
from collections import Counter
from itertools import cycle

import pytest

from reelrank.llm import queries
from reelrank.llm.columns import WORD
from reelrank.llm.mixing import mix, plan_copies, compute_source_targets
from tests.llm.helpers import DOCS_SCHEMA, sort_rows, table, with_extra_columns

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"


def _cap_and_redistribute(sizes):
    """Compute targets for cycling weights 1, 2, 3, iteratively capping and redistributing."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([1, 2, 3]))
    )
    capped_targets = {}
    while True:
        share = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name for name, weight in weights.items() if share * weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: share * weight for name, weight in weights.items()
            }
        capped_targets |= {name: 3 * sizes[name] for name in over_cap}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark, any_limits):
    sizes = {
        "B": 900,
        "a": 1,
        "b": 70,
        "é": 0,
        "\uffee": 500,
        "\U0001f3ac": 150,
        None: 20,
    }
    docs = table(
        spark,
        [(1, "w\x0b" * size, name) for name, size in sizes.items()],
        SOURCED_DOCS_SCHEMA,
    )
    targets = {
        row.source: row.target
        for row in compute_source_targets(docs, (1, 2, 3)).collect()
    }
    assert targets == pytest.approx(_cap_and_redistribute(sizes))


def test_named_weights_and_infeasible_budget(spark):
    docs = table(
        spark,
        [(1, "a b", "x"), (2, "a b c", None), (3, "a", "unnamed")],
        SOURCED_DOCS_SCHEMA,
    )
    assert sort_rows(compute_source_targets(docs, {"x": 1, None: 2})) == sort_rows(
        [("x", 2, 2.0), (None, 3, 4.0), ("unnamed", 1, 0.0)]
    )
    assert {
        row.target for row in compute_source_targets(docs, {"x": 1}, budget=9).collect()
    } == {0, 6}
    with pytest.raises(ValueError):
        compute_source_targets(docs, [1, -1])


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'w' AS text", "string(id % 3) AS source"
    )
    targets = compute_source_targets(docs, {"0": 0.3, "1": 1.0, "2": 1.7})
    counts = dict(sort_rows(plan_copies(docs, targets).groupBy("copies").count()))
    assert counts == pytest.approx({0: 7_000, 1: 16_000, 2: 7_000}, abs=250)

    mixed = mix(docs, targets)
    assert mixed.count() == counts[1] + 2 * counts[2]
    assert mixed.exceptAll(mix(docs.repartition(5), targets)).isEmpty()
    assert not mixed.exceptAll(mix(docs, targets, seed=1)).isEmpty()


def test_handles_edge_case_rows(spark, any_limits):
    rows = [
        (None, "w " * 300_000, "a"),
        (1, None, "a"),
        (2, "", "z"),
        (3, "", "a"),
        (3, "", "a"),
    ]
    docs = with_extra_columns(
        table(spark, rows, SOURCED_DOCS_SCHEMA), "size copies target source_size weight"
    )
    mixed = mix(docs, compute_source_targets(docs, [1], budget=2))
    assert mixed.columns == docs.columns
    assert sort_rows(mixed) == sort_rows(2 * docs.where("source = 'a'").collect())
    assert mix(docs.limit(0), compute_source_targets(docs.limit(0), [1])).count() == 0


def test_query_samples_each_document_at_its_source_rate(
    spark, site_dir, documents, capsys
):
    word_counts = {
        doc["doc_id"]: len(re.findall(WORD, doc["text"])) for doc in documents
    }
    sizes = Counter()
    for doc in documents:
        sizes[doc["source"]] += word_counts[doc["doc_id"]]
    result = queries.source_mix(spark, site_dir)
    targets = _cap_and_redistribute(sizes)

    rows = result.collect()
    assert {row.doc_id: row.size for row in rows} == word_counts
    for row in rows:
        rate = targets[row.source] / sizes[row.source]
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
