"""Exact Jaccard similarity self-join of documents on their word n-gram sets.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Each text is represented by the set of
its ``n``-word shingles, stored as 64-bit hashes. A text with fewer than ``n`` words has a single
shingle, and a text with no words has an empty set and matches nothing.

1. Deduplicate identical texts into one node, identified by their minimum ``doc_id``.
2. Generate candidates with prefix filtering (Xiao et al., 2008): similar sets must share one of
   their rarest shingles. Sets that share one within a size band form a candidate group; most sets
   belong to no group.
3. Split groups into tiles of bounded size. Within each tile, prune pairs using an upper bound on
   overlap from bitmap signatures, then verify the rest by sorted array intersection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from reelrank import settings
from reelrank.kernels.arrays import find_runs
from reelrank.llm.columns import (
    left_join_lookup,
    distinct_rows,
    null_to_empty,
    sha256,
    temp_column_name,
)
from reelrank.llm.kernels import buffers
from reelrank.llm.kernels.shingles import Tile, shingle_sets
from reelrank.llm.tally import HashCounts, map_with_tally
from reelrank.operators.graph import connected_roots
from reelrank.operators.joins import lookup_join, salted_join
from reelrank.sources.scratch import materialize_with_cleanup, materialize

_BANDS_PER_DOUBLING = 2
# When sizing tiles, a large set counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 2000
_LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)


def similarity_components(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, tile_rows: int = 256
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the component. The
    threshold is inclusive, null text is treated as empty, and duplicate input rows produce
    duplicate output rows. Rows with the same id are one node even if their texts differ. A row
    with a null id has no links and a null component.

    Already connected pairs are skipped, so the cost for a large group of near-duplicates is roughly
    linear rather than quadratic. ``tile_rows`` limits the rows on each side of a tile and does not
    affect the result.
    """

    def compute() -> DataFrame:
        join = _SimilarityJoin(docs, n, threshold, tile_rows)
        members = join.members()
        duplicate_links = members.filter("n_shingles > 0 AND doc_id != node").select(
            "node", "doc_id"
        )
        labels = _label_components(join.spanning_links().union(duplicate_links))
        labelled = lookup_join(
            members, labels.toDF("doc_id", "component"), "doc_id", "left"
        )
        component = coalesce("component", "doc_id").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component)

    return materialize_with_cleanup(docs.sparkSession, compute)


def find_similar_pairs(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, tile_rows: int = 256
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the mapping from input rows to nodes.

    The first DataFrame has ``node`` < ``other`` and their ``similarity``. The second has
    ``doc_id``, ``node`` and ``n_shingles`` for each input row. Nulls and duplicates are handled as
    in :func:`similarity_components`.
    """
    join = _SimilarityJoin(docs, n, threshold, tile_rows)
    return join.all_links(), join.members()


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the minimum ``doc_id`` in each component, plus rows with a null id."""
    components = similarity_components(docs, n, threshold)
    flag_col = temp_column_name()
    duplicate_ids = (
        components.filter("doc_id != component_id").select("doc_id").distinct()
    )
    flagged = left_join_lookup(
        docs, col("doc_id"), duplicate_ids.withColumn(flag_col, lit(True))
    )
    return flagged.filter(col(flag_col).isNull()).drop(flag_col)


class _SimilarityJoin:
    """Similarity self-join over a corpus's materialized shingle sets and candidate groups."""

    def __init__(
        self, docs: DataFrame, n: int, threshold: float, tile_rows: int
    ) -> None:
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n must be at least 1, and the threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._tile_rows = tile_rows
        texts = docs.select(
            col("doc_id").cast("long"),
            unhex(sha256("text")).alias("digest"),
            null_to_empty("text").alias("text"),
        )
        self._rows = materialize(
            texts.select("doc_id", "digest", octet_length("text").alias("n_bytes"))
        )
        self._sets = materialize(self._shingled(self._distinct(texts), n))
        self._groups = materialize(self._grouped())

    def members(self) -> DataFrame:
        """Return each input row's ``doc_id`` with the ``node`` and ``n_shingles`` of its text."""
        nodes = self._sets.select("digest", "node", "n_shingles")
        joined = salted_join(self._rows, nodes, ["digest"], "inner")
        return materialize(joined.select("doc_id", "node", "n_shingles"))

    def all_links(self) -> DataFrame:
        """Find all links by comparing each group's indexed members with all of its members."""
        tiles = self._groups.select(
            *_tile_columns("owner", col("is_indexed"), lit(True), "node")
        )
        return self._compare(self._tiled(tiles), spanning=False).distinct()

    def spanning_links(self) -> DataFrame:
        """Return a subset of links with the same connected components as the full join.

        The first pass splits each group into partitions and replicates the owner to each, at linear
        cost. For groups with multiple partitions, a second pass compares only the pairs with a node
        outside the group's largest component.
        """
        n_parts = ceil(F.sum("weight") / self._tile_rows).alias("n_parts")
        oversized = materialize(
            self._groups.groupBy("owner").agg(n_parts).filter("n_parts > 1")
        )
        members = lookup_join(self._groups, oversized, "owner", "left").fillna(
            {"n_parts": 1}
        )
        partition_id = _hash_or_replicate(col("node") != col("owner"), "n_parts")
        tile_key = xxhash64("owner", "part")
        tiles = members.withColumn("part", partition_id).select(
            *_tile_columns(tile_key, col("is_indexed"), lit(True), "node")
        )
        links = materialize(self._compare(tiles, spanning=True).drop("similarity"))
        if oversized.isEmpty():
            return links
        remaining_tiles = _build_remaining_tiles(
            members.filter("n_parts > 1"), connected_roots(links)
        )
        return links.union(
            self._compare(self._tiled(remaining_tiles), spanning=True).drop(
                "similarity"
            )
        )

    def _distinct(self, texts: DataFrame) -> DataFrame:
        """Deduplicate texts, keeping the minimum id. Only texts that share an id are shuffled."""
        duplicates = (
            self._rows.groupBy("digest")
            .agg(F.min("doc_id").alias("first"), count("*").alias("n_rows"))
            .filter("n_rows > 1")
        )
        return (
            lookup_join(
                distinct_rows(texts, "doc_id"),
                duplicates.drop("n_rows"),
                "digest",
                "left",
            )
            .filter("first IS NULL OR first = doc_id")
            .select("digest", col("doc_id").alias("node"), "text")
        )

    def _shingled(self, texts: DataFrame, n: int) -> DataFrame:
        threshold = self._threshold
        return map_with_tally(
            texts.withColumn("row_hash", xxhash64("digest")),
            self._rows.agg(F.sum("n_bytes")).first()[0] or 0,
            lambda block: shingle_sets(block["text"], n),
            lambda block, hash_counts: _describe_sets(block, hash_counts, n, threshold),
            "digest binary, node bigint, n_shingles bigint, n_indexed bigint, "
            "prefix array<bigint>, shingles binary",
        )

    def _grouped(self) -> DataFrame:
        """Build candidate groups of nodes that share a prefix shingle within a size band.

        The smaller set of a pair is *indexed* in its own band, using a shorter prefix. The larger
        set probes every band that could contain a match. Groups are keyed by their minimum indexed
        node, the ``owner``, so near-duplicates that share many shingles form a single group.
        """
        size = col("n_shingles")
        min_match_size = greatest(floor(size * float(self._threshold)), lit(1))
        is_indexed = (col("place") < col("n_indexed")) & (
            col("band") == _size_band(size)
        )
        entries = (
            self._sets.filter("node IS NOT NULL")
            .select(
                "node",
                size,
                "n_indexed",
                posexplode("prefix").alias("place", "shingle"),
            )
            .withColumn(
                "band", explode(sequence(_size_band(min_match_size), _size_band(size)))
            )
            .select(
                xxhash64("shingle", "band").alias("key"),
                "node",
                is_indexed.alias("is_indexed"),
                (1 + floor(size / _SHINGLES_PER_ROW)).alias("weight"),
            )
        )
        owner = F.min(when(col("is_indexed"), col("node"))).alias("owner")
        owners = entries.groupBy("key").agg(owner, count("*").alias("n_entries"))
        owners = owners.filter("n_entries > 1 AND owner IS NOT NULL").select(
            "key", "owner"
        )
        return (
            lookup_join(entries, materialize(owners), "key")
            .groupBy("owner", "node")
            .agg(
                bool_or("is_indexed").alias("is_indexed"),
                F.max("weight").alias("weight"),
            )
        )

    def _tiled(self, tiles: DataFrame) -> DataFrame:
        """Split both sides of each oversized tile into buckets, with one tile per bucket pair."""

        def count_buckets(side: str) -> Column:
            weight = F.sum(when(col(f"is_{side}"), col("weight")))
            return ceil(weight / self._tile_rows).alias(side)

        tiles = materialize(tiles)
        bucket_counts = (
            tiles.groupBy("tile")
            .agg(count_buckets("left"), count_buckets("right"))
            .dropna()
        )
        on_left = col("on_left")
        return (
            lookup_join(tiles, bucket_counts, "tile")
            .withColumn("on_left", explode(lit([True, False])))
            .filter(when(on_left, col("is_left")).otherwise(col("is_right")))
            .withColumn("row", _hash_or_replicate(on_left, "left"))
            .withColumn("column", _hash_or_replicate(~on_left, "right"))
            .select(
                *_tile_columns(
                    xxhash64("tile", "row", "column"), on_left, ~on_left, "class"
                )
            )
        )

    def _compare(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in buffers.rebatch_by_key(batches, "tile"):
                yield from _find_tile_links(table, threshold, spanning)

        sets = self._sets.filter("shingles IS NOT NULL").select(
            "node", "n_shingles", "shingles"
        )
        return (
            tiles.drop("weight")
            .join(sets, "node")
            .repartition(settings.get_max_tasks(tiles.sparkSession), "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                compare_partition, "node bigint, other bigint, similarity double"
            )
        )


def _size_band(size: Column) -> Column:
    return floor(log2(size) * _BANDS_PER_DOUBLING)


def _tile_columns(
    tile_key: Column | str, is_left: Column, is_right: Column, class_col: str
) -> list[Column]:
    """Build the columns that assign a node to a tile. Nodes in the same class are not compared."""
    return [
        xxhash64(tile_key).alias("tile"),
        is_left.alias("is_left"),
        is_right.alias("is_right"),
        col(class_col).alias("class"),
        col("node"),
        col("weight"),
    ]


def _hash_or_replicate(should_hash: Column, n_parts: str) -> Column:
    """Hash the node to one partition if ``should_hash``; otherwise replicate it to all of them."""
    hash_partition = array(pmod(xxhash64("node"), n_parts))
    return explode(
        when(should_hash, hash_partition).otherwise(sequence(lit(0), col(n_parts) - 1))
    )


def _build_remaining_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build two tiles per group for the pairs not contained in its largest component.

    One compares indexed nodes outside that component with all members. The other compares indexed
    nodes inside it with the nodes outside.
    """
    members = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = materialize(members)
    sizes = members.groupBy("owner", "root").count()
    largest = sizes.groupBy("owner").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    in_largest = col("root") == col("main")
    is_largest_tile = col("for_insiders")
    is_left = col("is_indexed") & (in_largest == is_largest_tile)
    is_right = ~(in_largest & is_largest_tile)
    return (
        lookup_join(members, largest, "owner")
        .withColumn("for_insiders", explode(lit([True, False])))
        .select(
            *_tile_columns(
                xxhash64("owner", is_largest_tile), is_left, is_right, "root"
            )
        )
    )


def _label_components(links: DataFrame) -> DataFrame:
    roots = connected_roots(links)
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, "root").select("node", "component")


def _describe_sets(
    block: pa.Table, hash_counts: HashCounts, n: int, threshold: Fraction
) -> pa.Table:
    """Compute each set's size and, if it can have a match, its shared shingles and their prefix."""
    hashes, offsets = buffers.flatten(shingle_sets(block["text"], n), np.uint64)
    counts = hash_counts.counts(hashes)
    index_overlap_ratio = 2 * threshold / (1 + threshold)
    prefixes, shingles, n_indexed = [], [], []
    for doc_hashes, frequencies in zip(
        buffers.split(hashes, offsets), buffers.split(counts, offsets)
    ):
        is_shared = frequencies > 1
        shared = doc_hashes[is_shared]
        n_prefix = min(
            len(shared) - math.ceil(threshold * len(doc_hashes)) + 1, len(shared)
        )
        if n_prefix > 0:
            prefixes.append(
                shared[np.argsort(frequencies[is_shared], kind="stable")[:n_prefix]]
            )
            shingles.append(shared.tobytes())
            n_indexed.append(
                len(shared) - math.ceil(index_overlap_ratio * len(doc_hashes)) + 1
            )
        else:
            prefixes.append(shared[:0])
            shingles.append(None)
            n_indexed.append(0)
    return pa.table(
        {
            "digest": block["digest"],
            "node": block["node"],
            "n_shingles": np.diff(offsets),
            "n_indexed": n_indexed,
            "prefix": buffers.as_lists(*buffers.flatten(prefixes, np.int64)),
            "shingles": pa.array(shingles, pa.binary()),
        }
    )


def _find_tile_links(
    tiles: pa.Table, threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    sets = buffers.split(*buffers.unpack(tiles["shingles"], np.uint64))
    columns = [
        tiles[name].to_numpy()
        for name in ("n_shingles", "is_left", "is_right", "class")
    ]
    nodes, links = tiles["node"].to_pylist(), []
    for start, size in zip(*find_runs(tiles["tile"].to_numpy())):
        tile = Tile(*(column[start : start + size] for column in (sets, *columns)))
        for row, other, similarity in tile.links(threshold, spanning):
            links.append(
                (*sorted([nodes[start + row], nodes[start + other]]), similarity)
            )
        if len(links) >= len(tiles) or start + size == len(tiles):
            yield pa.RecordBatch.from_struct_array(
                pa.array(links, pa.struct(_LINKS_SCHEMA))
            )
            links = []
