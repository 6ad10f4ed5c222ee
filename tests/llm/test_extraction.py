"""Tests for main-text extraction. The pages defined here are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelrank.llm import queries
from reelrank.llm.extraction import fit_extractor, extract_main_text, starter_extractor
from reelrank.llm.kernels.boosting import fit_forest
from reelrank.llm.kernels.dom import parse
from reelrank.llm.kernels.dom_features import PageBatch
from reelrank.llm.page_layouts import labelled_page
from tests.llm.helpers import prose, table, with_extra_columns

ARTICLE = ["The title", prose(1, 60), prose(2, 25), "Short.", prose(3, 80)]
PARTS = {
    "title": f"<h1>{ARTICLE[0]}</h1>",
    "start": f"<p>{ARTICLE[1]}</p>\n  <p>{ARTICLE[2]}",
    "rest": f"<p>{ARTICLE[3]}</p><p>{ARTICLE[4]}</p>",
    "links": "<ul>" + "<li><a href='/x'>Some link</a></li>" * 6 + "</ul>",
    "aside": prose(4, 20),
    "talk": prose(5, 150),
}
LAYOUTS = [
    "<header><h1><a href='/'>Site</a></h1><nav>{links}</nav></header><main><article>"
    "<header>{title}</header>{start}<aside>{aside}</aside>{rest}<footer>{aside}</footer></article>"
    "<section id='comments'><article><p>{talk}</p></article></section></main>",
    "<body class='has-sidebar'><div id='cookieBar'><p>{aside}</p></div><div class='col-8'>{title}"
    "<div class='post-body'>{start}<div class='ad_slot'>{aside}</div>{rest}</div></div>"
    "<div class='col-4 sidebar'><p>{aside}</p>{links}</div><div id='footer'>{aside}</div>",
    "<div class='a1'>{links}</div><div class='b2'>{title}{start}{rest}</div>"
    "<div class='c3'><h3>More</h3>{links}</div><div class='d4'>{aside}</div>",
    "<div class='hd'>{links}</div><div class='bd'>{title}"
    + "".join(f"<div class='k'><p>{block}</p></div>" for block in ARTICLE[1:])
    + "</div><div class='ft'>{aside}</div>",
    "<table><tr><td>{links}<td>{title}{start}{rest}<tr><td colspan=2>{aside}</table>",
    "<form id='page'><div class='menu'>{links}</div><div id='content'>{title}{start}{rest}"
    "<div class='comments'><div class='comment'><p>{talk}</p></div><div class='comment'>"
    "<p>{talk}</p></div></div></div></form>",
    "<div role='navigation'>{links}</div><div role='main'>{title}{start}{rest}<form><p>{aside}</p>"
    "<input><button>Send</button></form></div><div role='contentinfo'>{aside}</div>",
    "<article>{title}<section>{start}</section><p class='sponsored'>{aside}</p>"
    "<section>{rest}</section></article><div><div><b>Ann</b><p>{aside}</p></div>"
    "<div><b>Bo</b><p>{talk}</p></div></div>",
]


def _extract(spark, pages, model=None):
    pages_df = with_extra_columns(
        table(spark, enumerate(pages), "page_id int, html string"), "text"
    )
    extracted = pages_df.select(
        "page_id", extract_main_text("html", model or starter_extractor())
    ).collect()
    return [text for _, text in sorted(extracted)]


def _parse_text_blocks(page):
    return [node.text for node in parse(page) if node.text]


def test_extracts_articles_from_handwritten_layouts(spark):
    pages = [layout.format(**PARTS) for layout in LAYOUTS]
    assert _extract(spark, pages) == ["\n".join(ARTICLE)] * len(LAYOUTS)


def test_fitted_model_generalizes_to_held_out_pages(spark):
    rows = [*map(labelled_page, range(600)), (None, None)]
    train_df = table(spark, rows, "html string, text string")
    pages, articles = zip(*map(labelled_page, range(10_000, 10_200)))
    extracted = _extract(spark, pages, fit_extractor(train_df, max_pages=400))
    actual_lines, expected_lines = (
        set("\n".join(texts).split("\n")) for texts in (extracted, articles)
    )
    assert len(actual_lines & expected_lines) / len(actual_lines | expected_lines) > 0.9


def test_query_extracts_sample_articles(spark, larger_site_dir):
    expected = {}
    for page in pq.read_table(f"{larger_site_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    rows = queries.page_articles(spark, larger_site_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t b<b>c</b>&amp;&#x1F3AC; <p>d<br>e<br> <br>f",
            ["a bc&🎬", "d e", "f"],
        ),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->a", ["a"]),
        (
            "<div hidden><p>x</div><p style='display: none'>y<p>a<noscript><p>z</noscript>",
            ["a"],
        ),
        ("<ul><li>a<li>b</ul></div></p>c<b><p>d</b>e", ["a", "b", "c", "de"]),
        ("a <![nonsense]> b < c <select><option>x</select>", ["a b < c"]),
        ("<p>a&#" + "9" * 5_000 + ";b", ["a\N{REPLACEMENT CHARACTER}b"]),
    ],
)
def test_parses_visible_text_blocks(page, blocks):
    assert _parse_text_blocks(page) == blocks


def test_handles_edge_case_pages(spark):
    lines = [prose(seed, 12) for seed in range(12_000)]
    long_page = "<article>" + "".join(f"<p>{line}" for line in lines)
    nested_page = "<div>" * 5_000 + f"<article><h1>Deep</h1><p>{ARTICLE[1]}"
    pages = [
        None,
        "",
        "</p><div",
        f"<nav>{PARTS['links']}</nav>",
        long_page,
        nested_page,
        nested_page,
        ARTICLE[1],
    ]
    expected = [
        "",
        "",
        "",
        "",
        "\n".join(lines),
        *[f"Deep\n{ARTICLE[1]}"] * 2,
        ARTICLE[1],
    ]
    assert _extract(spark, pages) == expected
    assert _extract(spark, []) == []


def test_decode_returns_highest_scoring_consistent_labelling():
    batch = PageBatch([parse("<div><p>a</p><p>b</p></div><ul><li>c</ul>d")])
    n_nodes = len(batch.nodes)
    rng = np.random.default_rng(0)
    is_leaf = np.array([bool(node.text) for node in batch.nodes])
    subsets = (bits >> np.arange(n_nodes) & 1 for bits in range(1 << n_nodes))
    valid_labellings = [batch.below(is_leaf * subset) > 0 for subset in subsets]
    for logits in rng.normal(size=(200, n_nodes)):
        expected = max(valid_labellings, key=lambda labels: logits @ labels)
        assert batch.decode(logits).tolist() == expected.tolist()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((6_000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:5_000], labels[:5_000])
    assert np.mean((forest.logits(features[5_000:]) > 0) == labels[5_000:]) > 0.96
