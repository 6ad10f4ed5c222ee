"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import re

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    generate_seed_examples,
)
from tests.llm.helpers import sort_rows, table, with_extra_columns


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(generate_seed_examples(spark))


def _run_url_filter(spark, model, urls, rules=queries.URL_RULES):
    pages_df = table(spark, [(url,) for url in urls], "url string")
    return classify_urls(
        with_extra_columns(pages_df, "host path rule verdict block_score"), model, rules
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "https://M.Example.ORG/es/1?x=/#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://casino.example.org/en/2": (
            "casino.example.org",
            "/en/2",
            "org/",
            ALLOW,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://com/de/://org/": ("com", "/de/://org/", "com/de/", BLOCK),
        "http://É.com/DE/": ("É.com", "/DE/", None, ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = _run_url_filter(spark, model, cases).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert {row[0]: row[1:] for row in classified_df.collect()} == cases


def test_prefers_block_rule_on_tie_and_handles_edge_case_inputs(spark, model):
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "A.test")]
    urls = ["http://a.test/", "http://a.test/", "http://a.test/" + "xyz\n" * 100_000]
    assert (
        sort_rows(_run_url_filter(spark, model, urls, rules).select("verdict"))
        == [(BLOCK,)] * 3
    )
    assert sort_rows(
        _run_url_filter(spark, model, urls[:1], []).select("rule", "verdict")
    ) == [(None, ALLOW)]
    assert _run_url_filter(spark, model, []).count() == 0


def test_classifier_accuracy_on_holdout_urls(spark, model):
    holdout_df = generate_seed_examples(spark, 5_000).subtract(
        generate_seed_examples(spark)
    )
    rows = classify_urls(holdout_df, model).collect()
    assert np.mean([(row.verdict == BLOCK) == row.blocked for row in rows]) > 0.97


def test_host_and_path_use_separate_features(spark):
    rows = [(f"http://zork{n}.test/a", True) for n in range(20)] + [
        (None, False),
        ("x", None),
    ]
    rows += [(f"http://a{n}.test/zork", False) for n in range(20)]
    model = fit_url_model(table(spark, rows, "url string, blocked boolean"))
    classified_df = _run_url_filter(
        spark, model, ["http://my-zork.test/", "http://my.test/zork"], []
    )
    assert [row.verdict for row in classified_df.collect()] == [BLOCK, ALLOW]

    untrained_model = fit_url_model(table(spark, [], "url string, blocked boolean"))
    assert (
        _run_url_filter(spark, untrained_model, ["http://zork.test/"])
        .first()
        .block_score
        == 0.5
    )


def test_query_blocks_sample_spam_hosts_without_python_udfs_or_shuffles(
    spark, larger_site_dir, capsys
):
    result_df = queries.url_classifications(spark, larger_site_dir)
    spam_pattern = re.compile("casino|pills|bets|spam|ads-|adult")
    rows = result_df.where("rule IS NULL").collect()
    assert rows and all(
        (row.verdict == BLOCK) == bool(spam_pattern.search(row.host)) for row in rows
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
