"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    spark.conf.set(_BATCH_BYTES_KEY, spark.conf.get(_BATCH_BYTES_KEY, "4m"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def sha256(text: Column | str) -> Column:
    """Return the SHA-256 digest of the text's bytes as lowercase hex."""
    return sha2(utf8(text), 256)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("long")


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def null_safe_key(*columns: Column | str) -> Column:
    """Combine the columns into a single join key in which nulls compare equal."""
    fields = (col(column) if isinstance(column, str) else column for column in columns)
    return struct(*(field.alias(f"field{i}") for i, field in enumerate(fields)))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def left_join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup_df`` and add its remaining columns."""
    key_column = temp_column_name()
    value_columns = lookup_df.columns[1:]
    keyed_df = df.withColumn(key_column, key).drop(*value_columns)
    return lookup_join(
        keyed_df, lookup_df.toDF(key_column, *value_columns), key_column, "left"
    ).drop(key_column)


def distinct_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicate rows. If all ids are unique, this costs only a scan of the id column.

    Only rows with duplicate ids, including null, are shuffled, after map-side deduplication.
    """
    key_column = temp_column_name()
    keyed_df = df.withColumn(key_column, null_safe_key(id_column))
    duplicate_keys_df = materialize(
        keyed_df.groupBy(key_column).count().filter("count > 1").select(key_column)
    )
    if duplicate_keys_df.isEmpty():
        return df
    unique_df, candidates_df = (
        lookup_join(keyed_df, duplicate_keys_df, key_column, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.drop(key_column).unionByName(
        materialize(candidates_df.drop(key_column).distinct())
    )
