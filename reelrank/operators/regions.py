"""Top-k search over an inverted file (IVF) index, probing a few cells per query.

Neighboring cells are grouped into regions, so a query is shuffled once per region instead of once
per cell. The region of its nearest cell is searched first. Those results set a score threshold,
so the other regions return only the few matches that can still enter the top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from reelrank import settings
from reelrank.kernels.arrays import (
    iter_blocks,
    iter_groups,
    to_matrix,
    normalize_rows,
    unnest,
)
from reelrank.kernels.ranking import Candidates, top_k_in_groups
from reelrank.operators.joins import lookup_join
from reelrank.operators.matching import VectorTable
from reelrank.operators.windows import with_running_sums
from reelrank.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# Scores are negated so that an ascending sort puts the best match first.
_FOUND_MATCHES_TYPE = "array<struct<negated: double, match_id: bigint>>"
_PROBES_PER_STEP = 40_000

# Probes are streamed, so a task can process this many times the rows it could hold in memory.
_STREAMED = 4


def find_top_k_in_cells(
    probes: DataFrame,
    members: VectorTable,
    region_width: int,
    k: int,
    neighbors: bool = False,
) -> DataFrame:
    """Like ``find_top_k_matches``, but only search members whose ``group`` is in ``cells``.

    :param probes: queries with ``id``, ``features`` and ``cells`` (nearest cell first).
    :param region_width: cells per region; a cell's region is its id integer-divided by this.
    """

    def get_region(cell: Column) -> Column:
        return call_function("div", cell, lit(region_width))

    region_members = members.rows.withColumn("region", get_region(col("group")))
    max_members = max(
        2 * settings.get_max_matrix_values(members.spark) // members.n_factors, 16 * k
    )
    primary_region = get_region(col("cells")[0])
    region = col("region")

    region_probes = probes.withColumns(
        {"region": primary_region, "floor": lit(-np.inf)}
    )
    passthrough_cols = ["id", "features", "cells", "column"]
    first_pass = materialize(
        _search_tiles(
            _partition_into_tiles(region_probes, region_members, max_members),
            passthrough_cols,
            k,
            neighbors,
        )
    )

    other_regions = array_remove(
        array_distinct(transform("cells", get_region)), primary_region
    )
    threshold = coalesce(-get("found", k - 1)["negated"], lit(-np.inf))
    region_probes = (
        first_pass.filter("column = 0")
        .select("id", "features", "cells", threshold.alias("floor"))
        .withColumn("region", explode(other_regions))
        .withColumn("cells", F.filter("cells", lambda cell: get_region(cell) == region))
    )
    second_pass = _search_tiles(
        _partition_into_tiles(region_probes, region_members, max_members),
        ["id"],
        k,
        neighbors,
    )

    matches = first_pass.select("id", "found").unionByName(
        second_pass.filter(size("found") > 0)
    )
    top_k = F.slice(sort_array(flatten(collect_list("found"))), 1, k)
    by_query = matches.repartition(
        settings.get_task_count(members.spark, first_pass.count()), "id"
    )
    return (
        by_query.groupBy("id")
        .agg(top_k.alias("found"))
        .select("id", posexplode("found"))
        .selectExpr("id", "pos + 1 AS rank", "col.match_id", "-col.negated AS score")
    )


def _partition_into_tiles(
    probes: DataFrame, members: DataFrame, max_members: int
) -> DataFrame:
    """Repartition into tiles, each a bounded subset of a region's members followed by its probes.

    A large region is split into a grid of tiles. Each probe is hashed to a row and replicated
    across columns; each member is hashed to a column and replicated across rows.
    """
    # Spark converts long runs of empty arrays to Arrow many times faster than runs of nulls.
    members = members.withColumn("cells", array().cast("array<bigint>"))
    combined = members.unionByName(probes, allowMissingColumns=True)
    counts = materialize(
        combined.groupBy("region").agg(
            count("group").alias("held"), count("floor").alias("asked")
        )
    ).filter("held > 0 AND asked > 0")
    n_probes = counts.agg(F.sum("asked")).first()[0]
    if not n_probes:
        return combined.withColumn("column", lit(0)).limit(0)

    n_tasks = settings.get_task_count(combined.sparkSession, n_probes // _STREAMED)
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    # Each grid row replicates the members, so it needs enough probes to justify that cost.
    probes_per_row = greatest(
        lit(n_probes / n_tasks), least("held", lit(max_members)) / 2
    )
    grids = counts.select(
        "region",
        ceil(col("asked") / probes_per_row).alias("n_rows"),
        ceil(col("held") / max_members).alias("n_columns"),
    )
    grids = with_running_sums(grids, ["region"], end=n_rows * n_columns)
    n_tiles = grids.agg(F.max("end")).first()[0]

    is_probe = isnull("group")
    id_hash = xxhash64("id")
    replica_index = col("copy")
    n_replicas = when(is_probe, n_columns).otherwise(n_rows)
    row = when(is_probe, pmod(id_hash, n_rows)).otherwise(replica_index)
    column = when(is_probe, replica_index).otherwise(pmod(id_hash, n_columns))
    tile = (col("end") - 1 - row * n_columns - column).cast("int")
    return (
        lookup_join(combined, grids, "region")
        .withColumn("copy", explode(sequence(lit(0), n_replicas - 1)))
        .select(
            *combined.drop("region").columns, column.alias("column"), tile.alias("tile")
        )
        .repartitionById(n_tiles, "tile")
        .drop("tile")
        .sortWithinPartitions(is_probe)
    )


def _search_tiles(
    tiles: DataFrame, passthrough_cols: list[str], k: int, neighbors: bool
) -> DataFrame:
    """Return each probe's ``passthrough_cols`` and its top matches in the tile as ``found``."""

    def search_partition(batches: Batches) -> Batches:
        candidates_by_cell, probe_batches = _split_members_and_probes(
            batches, neighbors
        )
        for block in iter_blocks(probe_batches, _PROBES_PER_STEP):
            queries = to_matrix(block["features"])
            query_ids = None
            if neighbors:
                queries = normalize_rows(queries)
                query_ids = block["id"].to_numpy()
            probed_cells = unnest(block["cells"])
            thresholds = block["floor"].to_numpy()
            rows, ids, scores = top_k_in_groups(
                candidates_by_cell, queries, probed_cells, k, thresholds, query_ids
            )
            offsets = np.searchsorted(rows, np.arange(block.num_rows + 1)).astype(
                np.int32
            )
            matches = pa.StructArray.from_arrays(
                [-scores, ids], ["negated", "match_id"]
            )
            match_lists = pa.ListArray.from_arrays(offsets, matches)
            yield from block.select(passthrough_cols).append_column(
                "found", match_lists
            ).to_batches()

    schema = tiles.select(
        *passthrough_cols, lit(None).cast(_FOUND_MATCHES_TYPE).alias("found")
    ).schema
    return tiles.mapInArrow(search_partition, schema)


def _split_members_and_probes(
    batches: Batches, cosine: bool
) -> tuple[dict[int, Candidates], Batches]:
    """Return a tile's leading members grouped by cell, and a lazy iterator over its probes."""
    member_batches, probe_batches = [], iter(())
    for batch in batches:
        n_members = batch.num_rows - batch["group"].null_count
        member_batches.append(
            batch.slice(0, n_members).select(["id", "features", "group"])
        )
        if n_members < batch.num_rows:
            probe_batches = chain([batch.slice(n_members)], batches)
            break
    if not member_batches:
        return {}, probe_batches
    members = pa.Table.from_batches(member_batches).combine_chunks()
    member_batches.clear()
    cells = iter_groups(members["group"].to_numpy())
    return {
        cell: Candidates(members.take(rows), cosine) for cell, rows in cells
    }, probe_batches
