"""Score query vectors against candidate vectors without materializing their cross join.

Candidates whose measured size fits in memory are broadcast, and queries are scored in batches.
Otherwise both sides are hash-partitioned into bounded blocks, each pair of query and candidate
blocks is scored in its own task, and the partial results are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    size,
    xxhash64,
)

from reelrank import settings
from reelrank.kernels.arrays import (
    iter_blocks,
    iter_list_blocks,
    iter_groups,
    positions_in_runs,
    to_matrix,
    normalize_rows,
    unnest,
)
from reelrank.kernels.ranking import NO_CELLS, Candidates
from reelrank.operators.joins import lookup_join
from reelrank.operators.sizes import is_parallel_scan, repartition_for_compute
from reelrank.operators.windows import top_k_per_group
from reelrank.sources.scratch import materialize

Kernel = Callable[[pa.Table, Candidates], pa.Table]

MATCH_SCHEMA = "id bigint, rank int, match_id bigint, score double"

_VECTORS_PER_BLOCK = 50_000


class VectorTable:
    """A table of vectors with ``id`` and ``features`` columns and a lazily computed size.

    With a ``group`` column, a vector is a candidate only for queries in the same group.
    Set ``may_broadcast=False`` for tables that scale with user count and should not be collected.
    """

    def __init__(
        self, df: DataFrame, id_column: str, may_broadcast: bool = True
    ) -> None:
        self.spark = df.sparkSession
        self.rows = df.select(
            col(id_column).alias("id"), "features", *_get_group_columns(df)
        )
        self._may_broadcast = may_broadcast

    def ids(self, column_name: str) -> DataFrame:
        """Return only the id column, aliased to ``column_name``."""
        return self.rows.select(col("id").alias(column_name))

    @cached_property
    def _shape(self) -> tuple[int, int]:
        count, n_factors = self.rows.agg(F.count("*"), F.max(size("features"))).first()
        return count, n_factors or 0

    @property
    def count(self) -> int:
        """The number of vectors."""
        return self._shape[0]

    @property
    def n_factors(self) -> int:
        """The vector dimension, or 0 if the table is empty."""
        return self._shape[1]

    @property
    def fits_in_memory(self) -> bool:
        """Whether broadcasting is allowed and the whole table is small enough for it."""
        limit = settings.get_max_matrix_values(self.spark)
        return self._may_broadcast and self.count * self.n_factors <= limit

    @cached_property
    def shared(self) -> Broadcast:
        """The table as a broadcast variable."""
        if not self.fits_in_memory:
            raise ValueError("these vectors are too many to broadcast")
        return broadcast_vectors(self.rows)


def broadcast_vectors(df: DataFrame) -> Broadcast:
    """Broadcast vectors as an Arrow table sorted by ``id``. The caller must check their size."""
    return df.sparkSession.sparkContext.broadcast(df.toArrow().sort_by("id"))


def find_top_k_matches(
    queries: DataFrame,
    candidates: VectorTable,
    k: int,
    *,
    excluded: DataFrame | None = None,
    neighbors: bool = False,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates per query by dot product, breaking ties by smaller id.

    :param queries: ``id``, ``features`` and, if the candidates have one, ``group``.
    :param excluded: distinct ``id`` and ``match_id`` pairs that must not be matched.
    :param neighbors: run a nearest-neighbor search within one entity type: score by cosine
        similarity and exclude self-matches.
    :param decimals: scores that are equal when rounded to this many decimals are tied.
    :return: ``id``, 1-based ``rank``, ``match_id``, ``score`` and ``group`` if present.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")
    if neighbors and excluded is not None:
        raise ValueError("a neighbor search takes no exclusions")
    group_type = dict(queries.dtypes).get("group")
    schema = f"{MATCH_SCHEMA}, group {group_type}" if group_type else MATCH_SCHEMA

    def rank_block(block: pa.Table, candidate_block: Candidates) -> pa.Table:
        ids = block["id"].to_numpy()
        matrix = to_matrix(block["features"])
        exclusions = NO_CELLS
        if neighbors:
            matrix = normalize_rows(matrix)
            exclusions = candidate_block.cells(np.arange(len(ids)), ids)
        elif "marked" in block.column_names:
            exclusions = candidate_block.cells(*unnest(block["marked"]))
        rows, positions, scores = candidate_block.best(matrix, k, exclusions, decimals)
        top_k = build_match_table(ids, rows, candidate_block.ids[positions], scores)
        return (
            top_k.append_column("group", block["group"].take(rows))
            if group_type
            else top_k
        )

    matches = map_block_pairs(
        queries, candidates, rank_block, schema, marks=excluded, cosine=neighbors
    )
    return matches if candidates.fits_in_memory else merge_matches(matches, k, decimals)


def build_match_table(
    ids: np.ndarray, rows: np.ndarray, match_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Build a ``MATCH_SCHEMA`` table from matches already ordered by query and rank."""
    ranks = (positions_in_runs(rows) + 1).astype(np.int32)
    return pa.table(
        {"id": ids[rows], "rank": ranks, "match_id": match_ids, "score": scores}
    )


def merge_matches(
    partial_matches: DataFrame, k: int, decimals: int | None = None
) -> DataFrame:
    """Merge partial results from candidate blocks into the overall top ``k`` per ``id``."""
    score = col("score") if decimals is None else rint(col("score") * 10.0**decimals)
    return top_k_per_group(partial_matches, "id", [score.desc(), "match_id"], k)


def map_block_pairs(
    queries: DataFrame,
    candidates: VectorTable,
    kernel: Kernel,
    schema: str,
    *,
    marks: DataFrame | None = None,
    cosine: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to pairs of blocks, covering each query-candidate pair exactly once.

    ``marks`` holds distinct ``id`` and ``match_id`` pairs. The kernel receives them as a list
    column, ``marked``, which is filtered to the current candidates and so bounded by their count.
    """
    if candidates.fits_in_memory:
        return _map_with_broadcast(queries, candidates, kernel, schema, marks, cosine)
    return _map_with_cogroup(queries, candidates, kernel, schema, marks, cosine)


def _map_with_broadcast(
    queries: DataFrame,
    candidates: VectorTable,
    kernel: Kernel,
    schema: str,
    marks: DataFrame | None,
    cosine: bool,
) -> DataFrame:
    broadcast = candidates.shared
    block_size = _get_block_size(queries)
    max_marks = None if marks is None else settings.rows_per_task(queries.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates_by_group = {
            group: Candidates(rows, cosine)
            for group, rows in _split_groups(broadcast.value)
        }
        if max_marks:
            blocks = iter_list_blocks(batches, block_size, "marked", max_marks)
        else:
            blocks = iter_blocks(batches, block_size)
        for block in blocks:
            for group, rows in _split_groups(block):
                if group in candidates_by_group:
                    yield from kernel(rows, candidates_by_group[group]).to_batches()

    if marks is not None or not is_parallel_scan(queries):
        queries = repartition_for_compute(queries, "id")
    if marks is not None:
        candidate_ids = F.broadcast(candidates.ids("match_id"))
        marked = (
            marks.join(candidate_ids, "match_id", "left_semi")
            .groupBy("id")
            .agg(_collect_marked_ids())
        )
        queries = queries.join(marked, "id", "left")
    return queries.mapInArrow(process_partition, schema)


def _map_with_cogroup(
    queries: DataFrame,
    candidates: VectorTable,
    kernel: Kernel,
    schema: str,
    marks: DataFrame | None,
    cosine: bool,
) -> DataFrame:
    """Cogroup on a per-group block grid, replicating queries per column and candidates per row."""
    group_columns = _get_group_columns(queries)
    queries, candidate_df = _with_grid_size(queries, candidates)
    queries = queries.withColumn("row", _hash_block_id("n_rows"))
    queries = queries.withColumn("column", _explode_block_ids("n_columns"))
    candidate_df = candidate_df.withColumn("column", _hash_block_id("n_columns"))
    if marks is not None:
        block_lookup = candidate_df.select(
            col("id").alias("match_id"), *group_columns, "column"
        )
        join_keys = ["id", *group_columns, "column"]
        marked = (
            lookup_join(marks, block_lookup, "match_id")
            .groupBy(*join_keys)
            .agg(_collect_marked_ids())
        )
        queries = queries.join(marked, join_keys, "left")
    candidate_df = candidate_df.withColumn("row", _explode_block_ids("n_rows"))

    def process_block_pair(
        query_block: pa.Table, candidate_block: pa.Table
    ) -> pa.Table:
        if query_block.num_rows and candidate_block.num_rows:
            return kernel(query_block, Candidates(candidate_block, cosine))
        return pa.table({})

    left, right = (
        # Re-alias columns to avoid ambiguous references when both sides come from the same table.
        df.select(*(col(name).alias(name) for name in df.columns))
        .drop("n_rows", "n_columns")
        .groupBy(*group_columns, "row", "column")
        for df in (queries, candidate_df)
    )
    return left.cogroup(right).applyInArrow(process_block_pair, schema)


def _with_grid_size(
    queries: DataFrame, candidates: VectorTable
) -> tuple[DataFrame, DataFrame]:
    """Add the per-group query and candidate block counts to both sides."""
    block_size = _get_block_size(queries)
    if not _get_group_columns(queries):
        counts = {"n_rows": queries.count(), "n_columns": candidates.count}
        size_columns = {
            name: lit(count // block_size + 1) for name, count in counts.items()
        }
        return queries.withColumns(size_columns), candidates.rows.withColumns(
            size_columns
        )
    sizes = materialize(
        queries.select("group", lit(True).alias("is_query"))
        .unionByName(candidates.rows.select("group", lit(False).alias("is_query")))
        .groupBy("group")
        .agg(
            ceil(count_if("is_query") / block_size).alias("n_rows"),
            ceil(count_if(~col("is_query")) / block_size).alias("n_columns"),
        )
        .filter("n_rows > 0 AND n_columns > 0")
    )
    return lookup_join(queries, sizes, "group"), lookup_join(
        candidates.rows, sizes, "group"
    )


def _get_block_size(df: DataFrame) -> int:
    return min(_VECTORS_PER_BLOCK, settings.rows_per_task(df.sparkSession))


def _hash_block_id(block_count_column: str) -> Column:
    return pmod(xxhash64("id"), col(block_count_column))


def _explode_block_ids(block_count_column: str) -> Column:
    """Emit one row per block id, with the same type as :func:`_hash_block_id`.

    The types must match: a cogroup does not cast its keys, and different types hash differently.
    """
    return explode(sequence(lit(0), col(block_count_column).cast("bigint") - 1))


def _collect_marked_ids() -> Column:
    return collect_list("match_id").alias("marked")


def _get_group_columns(df: DataFrame) -> list[str]:
    return ["group"] if "group" in df.columns else []


def _split_groups(table: pa.Table) -> Iterator[tuple[object, pa.Table]]:
    if "group" in table.column_names:
        encoded = table["group"].combine_chunks().dictionary_encode()
        for code, rows in iter_groups(encoded.indices.to_numpy()):
            yield encoded.dictionary[code].as_py(), table.take(rows)
    elif table.num_rows:
        yield None, table
