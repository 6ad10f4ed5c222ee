"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelrank import settings
from reelrank.operators.sizes import (
    estimate_size_bytes,
    has_fixed_width,
    is_scan,
    measure_size_bytes,
)
from reelrank.session import configured
from reelrank.sources.scratch import materialize

# Skip measuring a table if its estimated size times this factor is within the broadcast limit.
_NUMERIC_SIZE_FACTOR = 16
_VARIABLE_WIDTH_SIZE_FACTOR = 256

_N_SLOTS = 1 << 20
_SAMPLES_PER_TASK = 100
_BITS_PER_ID = 3

# Parquet checks each IN value against page min/max statistics, but by default only for up to ten.
_MAX_PUSHDOWN_IDS = 500
_PUSHDOWN_SAMPLE_ROWS = 4 * _MAX_PUSHDOWN_IDS
_IN_FILTER_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_PUSHDOWN_IDS)
}


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    The lookup table is broadcast if its in-memory size is within the limit. Estimates from
    compressed files can be far too low, so it is measured first unless it is clearly small enough.
    Tables over the limit fall back to a salted shuffle join.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    broadcast_limit = settings.get_max_broadcast_bytes(fact_df.sparkSession)
    safety_factor = (
        _NUMERIC_SIZE_FACTOR
        if has_fixed_width(lookup_df)
        else _VARIABLE_WIDTH_SIZE_FACTOR
    )
    if estimate_size_bytes(lookup_df) * safety_factor > broadcast_limit:
        lookup_df = lookup_df if is_scan(lookup_df) else materialize(lookup_df)
        if measure_size_bytes(lookup_df) > broadcast_limit:
            return salted_join(fact_df, lookup_df, join_keys, how)
    return fact_df.join(broadcast(lookup_df), join_keys, how)


def semi_join(
    df: DataFrame, probe_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``df`` whose join key appears in ``probe_df``.

    Prefiltering this way before an anti or outer join lets Spark broadcast a small set of probe
    keys, so the large table is only scanned. Joining it directly would always shuffle it.
    """
    return df.join(probe_df.select(*join_keys).distinct(), list(join_keys), "left_semi")


def prefilter_with_bloom(
    df: DataFrame, probe_df: DataFrame, id_column: str
) -> DataFrame:
    """Filter ``df`` to a superset of the rows with an id in ``probe_df``, without shuffling it.

    The ids are broadcast as a Bloom filter of bounded size, so a downstream join shuffles few
    unmatched wide rows. A small table is returned unfiltered.
    """
    if estimate_size_bytes(df) <= settings.get_max_broadcast_bytes(df.sparkSession):
        return df
    key = col(id_column).cast("bigint")
    slot = pmod(xxhash64(key), _N_SLOTS)
    mask = lit(0)
    for hash_index in range(_BITS_PER_ID):
        bit_index = pmod(F.hash(key, lit(hash_index)), lit(64))
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = probe_df.groupBy(slot.alias("_slot")).agg(
        bit_or(mask).alias("_word")
    )
    may_match = (slot == col("_slot")) & (col("_word").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), may_match, "left_semi")


def prefilter_with_pushdown(
    df: DataFrame, probe_df: DataFrame, id_column: str
) -> DataFrame:
    """Filter ``df`` to a superset of the rows with an id in ``probe_df``, using predicate pushdown.

    If the table is stored sorted by id, each id reads about one page and the rest are skipped.
    If there are too many ids to push down, the table is returned unfiltered.
    """
    ids_df = probe_df.select(id_column).dropna()
    # The first rows nearly always show whether there are too many ids, which avoids a shuffle.
    id_rows = ids_df.take(_PUSHDOWN_SAMPLE_ROWS)
    if len(id_rows) == _PUSHDOWN_SAMPLE_ROWS and len(set(id_rows)) <= _MAX_PUSHDOWN_IDS:
        id_rows = ids_df.distinct().take(_MAX_PUSHDOWN_IDS + 1)
    probe_ids = sorted({row[0] for row in id_rows})
    if len(probe_ids) > _MAX_PUSHDOWN_IDS:
        return df
    with configured(df.sparkSession, _IN_FILTER_PUSHDOWN_CONF):
        return (
            materialize(df.filter(col(id_column).isin(probe_ids)))
            if probe_ids
            else df.limit(0)
        )


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``fact_df`` in proportion to its row count."""
    rows_per_task = settings.rows_per_task(fact_df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    salt_column, count_column = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("salt", "n_salts")
    )
    hot_keys = materialize(
        fact_df.select(*join_keys)
        .sample(fraction, seed=0)
        .groupBy(*join_keys)
        .agg(ceil(count("*") / (fraction * rows_per_task)).alias(count_column))
        .filter(col(count_column) > 1)
    )
    # Hash hot keys into a fixed number of slots to bound the broadcast size. Colliding keys use
    # the largest salt count in their slot, so every hot key gets enough salts.
    slot = pmod(xxhash64(*(col(key).cast("string") for key in join_keys)), _N_SLOTS)
    salt_counts = hot_keys.groupBy(slot.alias(salt_column)).agg(
        F.max(count_column).alias(count_column)
    )

    n_salts = coalesce(count_column, lit(1))
    hashable_columns = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in fact_df.dtypes
        if "map<" not in dtype
    )
    row_salt = pmod(xxhash64(*hashable_columns), n_salts)
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    left, right = (
        df.withColumn(salt_column, slot)
        .join(broadcast(salt_counts), salt_column, "left")
        .withColumn(salt_column, salt)
        .drop(count_column)
        for df, salt in ((fact_df, row_salt), (lookup_df, exploded_salts))
    )
    return left.join(right.hint("merge"), [*join_keys, salt_column], how).drop(
        salt_column
    )
