"""Feature extraction for DOM nodes, and tree-constrained decoding of the content nodes."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np

from reelrank.llm.kernels.dom import Node

# Tokens commonly used in class, id and role attributes.
CONTENT_TOKENS = set(
    "article blog body content entry main post prose story text".split()
)
BOILERPLATE_TOKENS = set(
    "ad ads adsense advert advertisement advertising alert aside banner bottom breadcrumb "
    "breadcrumbs byline comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog discussion disqus feedback foot footer gdpr legal login masthead menu meta "
    "modal nav navbar navigation newsletter notice outbrain pager pagination popular popup promo "
    "rail recommended related replies reply respond responses search share sharing side sidebar "
    "signup social sponsor sponsored subscribe tags teaser thread toolbar topbar trending "
    "widget".split()
)
_TAG_KINDS = {
    "content": "article main",
    "clutter": "aside dialog footer menu nav",
    "header": "header",
    "form": "form",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "prose": "blockquote p pre",
    "list": "dd dl dt li ol ul",
    "table": "table tbody td th thead tr",
    "text": "#text",
}
_TAG_TO_KIND = {tag: kind for kind, tags in _TAG_KINDS.items() for tag in tags.split()}
_TEXT_FLOW_KINDS = ("text", "title", "heading", "prose", "list")


class PageBatch:
    """The nodes of multiple pages, indexed consecutively. Each root is its own parent."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        sizes = [len(page) for page in pages]
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.root = (np.cumsum(sizes) - sizes)[self.page]
        self.parent = self.root + np.array([node.parent for node in self.nodes])
        self._edges = [
            pair for pair in enumerate(self.parent.tolist()) if pair[0] != pair[1]
        ]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node's subtree."""
        totals = values.astype(float).tolist()
        for child, parent in reversed(self._edges):
            totals[parent] += totals[child]
        return np.array(totals)

    def above(self, values: np.ndarray, combine: Callable = max) -> np.ndarray:
        """Aggregate the values along the path from the root to each node using ``combine``."""
        totals = values.astype(float).tolist()
        for child, parent in self._edges:
            totals[child] = combine(totals[child], totals[parent])
        return np.array(totals)

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per node."""
        builder = _FeatureBuilder(self)
        columns = [
            *builder.names(),
            *builder.density(),
            *builder.position(),
            *builder.siblings(),
        ]
        return np.column_stack(columns).astype(np.float32)

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Return a mask of the most likely node selection that satisfies the tree constraints.

        A node can be selected only if its parent is, and an element only if a descendant text node
        is. A bottom-up pass computes each subtree's best score given that its root is selected. A
        top-down pass then selects each child of a selected node if its score is positive or it is
        the best-scoring child.
        """
        gains, n_nodes = logits.tolist(), len(logits)
        positive_gain = [0.0] * n_nodes
        best_gain = [-np.inf] * n_nodes
        best_child = [-1] * n_nodes
        parents = self.parent.tolist()
        for node in reversed(range(n_nodes)):
            if not self.nodes[node].text:
                gains[node] += positive_gain[node] or best_gain[node]
            if (parent := parents[node]) != node:
                positive_gain[parent] += max(gains[node], 0.0)
                if gains[node] >= best_gain[parent]:
                    best_gain[parent], best_child[parent] = gains[node], node
        is_selected = [gain > 0 for gain in gains]
        for child, parent in self._edges:
            is_candidate = is_selected[child] or best_child[parent] == child
            is_selected[child] = is_selected[parent] and is_candidate
        return np.array(is_selected)


class _FeatureBuilder:
    """Builds the feature groups. A node's *box* is its nearest container, possibly itself."""

    def __init__(self, batch: PageBatch) -> None:
        self.batch = batch
        kinds = np.array([_TAG_TO_KIND.get(node.tag, "") for node in batch.nodes])
        self.is_kind = is_kind = {kind: kinds == kind for kind in _TAG_KINDS}
        self.is_box = ~np.isin(kinds, _TEXT_FLOW_KINDS)
        self.box = batch.above(self.is_box * np.arange(len(kinds))).astype(int)

        self.own_chars = self.each(lambda node: len(node.text))
        link_chars = self.each(lambda node: node.n_link_chars)
        self.chars = batch.below(self.own_chars)
        self.link_share = batch.below(link_chars) / (self.chars + 1)
        self.page_share = self.chars / (self.chars[batch.root] + 1)

        self.named_clutter = self.each(
            lambda node: not BOILERPLATE_TOKENS.isdisjoint(node.tokens)
        )
        self.is_suspect = self.named_clutter | is_kind["clutter"] | is_kind["form"]
        # Detect wrappers by their landmarks so names like "with-sidebar" don't count as boilerplate.
        is_landmark = self.each(lambda node: node.tag in ("h1", "main", "body"))
        is_wrapper = (batch.below(is_landmark) > 0) & (
            batch.below(is_kind["prose"]) > 0
        )
        self.in_clutter = (
            batch.above(is_kind["clutter"] | self.is_suspect & ~is_wrapper) > 0
        )
        self.own_prose = (self.own_chars - link_chars) * ~self.in_clutter
        self.is_title = is_kind["title"] & ~self.in_clutter & (self.link_share < 0.5)
        self.n_titles = batch.below(self.is_title)

    def each(self, func: Callable[[Node], object]) -> np.ndarray:
        return np.array([func(node) for node in self.batch.nodes])

    def names(self) -> list[np.ndarray]:
        """Compute tag and attribute token features for each node, its ancestors and its page."""
        batch, is_kind = self.batch, self.is_kind
        has_content_token = self.each(
            lambda node: not CONTENT_TOKENS.isdisjoint(node.tokens)
        )
        columns = [
            *is_kind.values(),
            *(
                is_kind[kind][batch.parent]
                for kind in ("title", "heading", "prose", "list")
            ),
            self.is_box[batch.parent],
            is_kind["table"][self.box],
            self.each(lambda node: len(node.tokens))[self.box],
            has_content_token,
            self.named_clutter,
            self.in_clutter,
            batch.above(
                is_kind["header"] | self.each(lambda node: "header" in node.tokens)
            ),
            batch.above(self.is_suspect * (1 - self.page_share)),
        ]
        for is_content in (is_kind["content"], is_kind["content"] | has_content_token):
            is_content = is_content & ~self.in_clutter
            n_above = batch.above(is_content, operator.add)
            n_below = batch.below(is_content)
            n_elsewhere = n_below[batch.root] - n_above - n_below + is_content
            columns += [is_content[self.box], n_above, n_below, n_elsewhere]
        return columns

    def density(self) -> list[np.ndarray]:
        """Compute text length, text density and link density features for each subtree."""
        batch = self.batch
        chars = self.chars
        container = self.box
        n_blocks = batch.below(self.is_kind["text"])
        prose = batch.below(self.own_prose)
        prose_share = prose / (prose[batch.root] + 1)
        control_density = batch.below(self.each(lambda node: node.n_controls)) / (
            n_blocks + 1
        )
        return [
            chars,
            chars / (n_blocks + 1),
            chars / (batch.below(self.each(lambda node: node.n_tags)) + 1),
            chars / (chars[batch.parent] + 1),
            n_blocks,
            n_blocks[container],
            self.page_share,
            *(
                prose_share,
                prose_share[container],
                prose_share[batch.parent[container]],
            ),
            *(
                self.link_share,
                self.link_share[batch.parent],
                self.link_share[container],
            ),
            batch.above(control_density * (self.n_titles == 0)),
        ]

    def position(self) -> list[np.ndarray]:
        """Compute depth, and position relative to the title and the container with the most prose."""
        batch = self.batch
        root = self.batch.root
        container = self.box
        container_prose = np.bincount(container, self.own_prose, len(container))
        max_prose = np.zeros(len(container))
        np.maximum.at(max_prose, root, container_prose)
        chars_before = np.cumsum(self.own_chars) - self.own_chars
        columns = [
            batch.above(np.ones(len(container)), operator.add),
            (chars_before - chars_before[root]) / (self.chars[root] + 1),
            container_prose[container] / (max_prose[root] + 1),
            self.n_titles[root],
        ]
        for is_reference in (
            self.is_title,
            (container_prose == max_prose[root]) & (container_prose > 0),
        ):
            n_below = batch.below(is_reference)
            n_before = np.cumsum(is_reference) - is_reference
            distance = batch.above(self.is_box & (n_below == 0), operator.add)
            columns += [
                n_below,
                batch.above(is_reference),
                n_before - n_before[root],
                distance,
            ]
        return columns

    def siblings(self) -> list[np.ndarray]:
        """Compute features from sibling counts, similar siblings and the two adjacent siblings."""
        nodes = self.batch.nodes
        parent = self.batch.parent
        n_nodes = len(self.box)
        signatures = [
            (parent_id, node.tag, node.tokens)
            for parent_id, node in zip(parent.tolist(), nodes)
        ]
        n_similar = np.fromiter(map(Counter(signatures).get, signatures), int, n_nodes)
        children = np.flatnonzero(parent != np.arange(n_nodes))
        children = children[np.argsort(parent[children], kind="stable")]
        same_parent = parent[children[1:]] == parent[children[:-1]]
        prev_siblings = children[:-1][same_parent]
        next_siblings = children[1:][same_parent]
        neighbors = np.full((2, n_nodes), -1)
        neighbors[0, next_siblings], neighbors[1, prev_siblings] = (
            prev_siblings,
            next_siblings,
        )

        # Similar containers right after the title indicate the article; after prose, its comments.
        first_seen = {}
        first_similar = [
            first_seen.setdefault(signature, node)
            for node, signature in enumerate(signatures)
        ]
        prose = self.own_prose * (self.batch.above(self.is_title) == 0)
        prose_before = np.cumsum(prose) - prose
        is_section_start = self.is_title | (parent == np.arange(n_nodes))
        prose_since_title = prose_before - np.maximum.accumulate(
            prose_before * is_section_start
        )
        is_branch = self.is_box & (self.n_titles == 0) & (self.n_titles[parent] > 0)
        group_prose = np.bincount(first_similar, self.batch.below(prose), n_nodes)[
            first_similar
        ]
        return [
            self.batch.above(is_branch * (1 + prose_since_title[first_similar])),
            self.batch.above(
                is_branch * group_prose / (group_prose[self.batch.root] + 1)
            ),
            self.batch.above(is_branch * n_similar / np.bincount(parent)[parent]),
            np.bincount(parent)[parent],
            n_similar,
            self.batch.above(self.is_box * n_similar * (self.n_titles == 0)),
            *np.append(self.chars, -1)[neighbors],
            *np.append(self.link_share, -1)[neighbors],
        ]
