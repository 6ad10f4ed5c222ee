"""Main text extraction from web pages using boosted trees over DOM nodes.

The model predicts whether each node's subtree contains main text. Decoding then picks the most
likely labeling that is consistent between ancestors and descendants. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from reelrank.llm.columns import null_to_empty, uniform_hash
from reelrank.llm.kernels.boosting import Forest, fit_forest
from reelrank.llm.kernels.buffers import iter_texts
from reelrank.llm.kernels.dom import parse
from reelrank.llm.kernels.dom_features import PageBatch
from reelrank.llm.page_layouts import labelled_page

_NODES_PER_BATCH = 10_000


def extract_main_text(html: Column | str, model: Forest) -> Column:
    """Extract the article from a full page as newline-separated blocks in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Scripts, styles and hidden elements are excluded. A null or empty page, or one without an
    article, yields the empty string. Malformed markup and arbitrarily deep nesting are supported.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = [
            text
            for batch in _parse_pages(iter_texts(pages))
            for text in _extract_articles(batch, model)
        ]
        return pa.array(texts, pa.string())

    return extract(html)


def fit_extractor(
    training_df: DataFrame, max_pages: int = 2000, seed: int = 0
) -> Forest:
    """Train on ``html`` and its main ``text`` (one block per line), treating nulls as empty.

    At most ``max_pages`` pages are sampled by hash and collected to the driver. Falls back to
    :func:`starter_extractor` if the sample is empty.
    """
    pages_df = training_df.select(
        null_to_empty("html").alias("html"), null_to_empty("text").alias("text")
    )
    sample_key = uniform_hash(seed, "html")
    candidates_df = pages_df.filter(
        sample_key < 2 * max_pages / max(pages_df.count(), 1)
    )
    sample = candidates_df.orderBy(sample_key, "text").limit(max_pages).collect()
    return _fit(sample, seed) if sample else starter_extractor()


@cache
def starter_extractor(n_pages: int = 2000) -> Forest:
    """Train a default extractor on ``n_pages`` synthetic pages with common layouts."""
    return _fit([labelled_page(page_index) for page_index in range(n_pages)], seed=0)


def _fit(examples: list[tuple[str, str]], seed: int) -> Forest:
    batch = PageBatch([parse(html) for html, _ in examples])
    main_blocks = [set(text.split("\n")) - {""} for _, text in examples]
    is_main = np.array(
        [
            node.text in main_blocks[page_index]
            for node, page_index in zip(batch.nodes, batch.page)
        ]
    )
    return fit_forest(batch.features(), batch.below(is_main) > 0, seed=seed)


def _parse_pages(pages: Iterable[str]) -> Iterator[PageBatch]:
    parsed_pages, n_nodes = [], 0
    for html in pages:
        parsed_pages.append(parse(html))
        n_nodes += len(parsed_pages[-1])
        if n_nodes >= _NODES_PER_BATCH:
            yield PageBatch(parsed_pages)
            parsed_pages, n_nodes = [], 0
    if parsed_pages:
        yield PageBatch(parsed_pages)


def _extract_articles(batch: PageBatch, model: Forest) -> list[str]:
    blocks_by_page = [[] for _ in range(batch.page[-1] + 1)]
    for node_index in np.flatnonzero(
        batch.decode(model.logits(batch.features()))
    ).tolist():
        if text := batch.nodes[node_index].text:
            blocks_by_page[batch.page[node_index]].append(text)
    return ["\n".join(blocks) for blocks in blocks_by_page]
