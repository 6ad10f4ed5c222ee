"""Exact deduplication of a stream of Parquet files, using only DataFrame operations.

The stream's keyed state is stored in RocksDB and never expires. For each digest it holds the row
count, the id and locator (file and row) of the retained row, and the locator of the first row
seen, the reference row (``witness``). The state holds no text: a row that matches a known digest
is compared byte for byte with the reference row by reading both back through their locators.
Duplicates are counted map-side before the shuffle, so a text may have any number of them.

Source files must stay in place for as long as the state is used.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    first,
    floor,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from reelrank.llm.columns import (
    left_join_lookup,
    null_safe_key,
    null_to_empty,
    sha256,
    temp_column_name,
)
from reelrank.operators.joins import lookup_join
from reelrank.operators.sizes import get_parquet_location
from reelrank.session import ROCKSDB_STATE_CONF, configured
from reelrank.sources.files import escape_glob
from reelrank.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    new_scratch_path,
)
from reelrank.sources.store import Commit, Store
from reelrank.streaming.runner import apply_batches, read_parquet_stream

_DOCS_SCHEMA = "doc_id bigint, text string"
_DOC_LOCATOR_SCHEMA = "doc_id bigint, locator struct<file: string, row: bigint>"
_ROWS_SCHEMA = f"digest string, {_DOC_LOCATOR_SCHEMA}"
_GROUPS_SCHEMA = (
    f"digest string, keeper struct<{_DOC_LOCATOR_SCHEMA}>, group_size bigint"
)
# Candidates in a bucket of this many consecutive file rows share one copy of their reference text.
_ROWS_PER_REFERENCE = 256


def start_dedup_stream(
    store: Store,
    source_path: str,
    *,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
    digest: Callable[[str], Column] = sha256,
) -> StreamingQuery:
    """Deduplicate the Parquet files (``doc_id``, ``text``) at ``source_path`` into ``store``.

    The query processes all new files and stops, or keeps polling if ``trigger_interval`` is set.
    After a failure it resumes from the store. Any ``digest`` function finds the same duplicates;
    a weak one only adds collisions to resolve.
    """
    spark = store.spark
    stream_df = read_parquet_stream(
        spark, source_path, _DOCS_SCHEMA, files_per_batch
    ).select(digest("text").alias("digest"), "doc_id", _row_locator())
    arrival_order = struct(current_timestamp().alias("batch_time"), "locator")
    by_digest = stream_df.withColumn("sighting", arrival_order).groupBy("digest")
    groups_df = by_digest.agg(
        F.max(struct("doc_id", "locator")).alias("keeper"),
        count("*").alias("group_size"),
        F.min("sighting")["locator"].alias("witness"),
    )
    combined_df = stream_df.unionByName(groups_df, allowMissingColumns=True)
    with configured(spark, ROCKSDB_STATE_CONF):
        return apply_batches(
            combined_df,
            store,
            "exact",
            _record,
            every=trigger_interval,
            output_mode="update",
        )


def read_dedup_results(store: Store) -> DataFrame:
    """Read the deduplication result for each input row.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per distinct text
    is kept: the one with the largest id (null is smallest). Ties go to the last row in the file.
    """
    snapshot = store.snapshot()
    rows_df = snapshot.read("rows", _ROWS_SCHEMA)
    groups_df = snapshot.read("groups", _GROUPS_SCHEMA)
    results_df = lookup_join(rows_df, groups_df, "digest", "left")
    collisions_df = snapshot.read("collisions", f"{_ROWS_SCHEMA}, text string")
    if not collisions_df.isEmpty():
        results_df = _resolve_collisions(results_df, collisions_df)
    retained_row = coalesce("keeper", struct("doc_id", "locator"))
    return results_df.select(
        "doc_id",
        retained_row["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (retained_row["locator"] == col("locator")).alias("kept"),
        "digest",
        "locator",
    )


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Stream a table through fresh state and return its :func:`read_dedup_results` output.

    A table read directly from Parquet is streamed from its source files; any other table is
    written to the scratch directory first.
    """
    return _run_streaming_dedup(
        _ensure_on_disk(docs, col("doc_id").cast("long"), col("text"))
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_duplicates` keeps, with all their columns."""
    docs = _ensure_on_disk(docs, col("*"))
    flag_column = temp_column_name()
    duplicates_df = (
        _run_streaming_dedup(docs)
        .filter(~col("kept"))
        .select("locator", lit(True).alias(flag_column))
    )
    flagged_df = left_join_lookup(
        docs, _row_locator(docs.metadataColumn("_metadata")), duplicates_df
    )
    return flagged_df.filter(col(flag_column).isNull()).drop(flag_column)


def _ensure_on_disk(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs if get_parquet_location(docs) else materialize(docs.select(*columns))


def _run_streaming_dedup(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    # File streams require a directory or glob, so use a glob to support single files too.
    parent_dir, _, basename = escape_glob(get_parquet_location(docs)).rpartition("/")
    pattern = f"{parent_dir}/{{{basename}}}"

    def compute() -> DataFrame:
        store = Store(spark, new_scratch_path(spark, "exact"))
        start_dedup_stream(store, pattern).awaitTermination()
        return read_dedup_results(store)

    return materialize_with_cleanup(spark, compute)


def _row_locator(metadata: Column | None = None) -> Column:
    metadata = col("_metadata") if metadata is None else metadata
    file_path = metadata["file_path"].alias("file")
    row_index = metadata["row_index"].alias("row")
    return struct(file_path, row_index).alias("locator")


def _record(commit: Commit, batch: DataFrame) -> None:
    """Append a micro-batch's rows and hash collisions, and upsert its updated duplicate groups."""
    # Read the batch back through the store's session to compute it once and plan it with AQE.
    path = new_scratch_path(commit.spark, "batch")
    batch.write.parquet(path)
    batch = commit.spark.read.schema(batch.schema).parquet(path)
    rows_df = batch.filter("group_size IS NULL").select("digest", "doc_id", "locator")
    groups_df = batch.filter("group_size > 1")
    candidates_df = lookup_join(
        rows_df, groups_df.select("digest", "witness"), "digest"
    ).filter("locator != witness")
    commit.append("rows", rows_df)
    commit.upsert(
        "groups", groups_df.select("digest", "keeper", "group_size"), ["digest"]
    )
    if not (candidates_df := materialize(candidates_df)).isEmpty():
        commit.append("collisions", _find_hash_collisions(candidates_df))


def _find_hash_collisions(candidates_df: DataFrame) -> DataFrame:
    """Find candidates whose ``text`` differs from the reference row's, scanning their files once."""
    bucket = xxhash64("locator.file", floor(col("locator.row") / _ROWS_PER_REFERENCE))
    candidates_df = candidates_df.withColumn("bundle", bucket)
    references_df = candidates_df.select(
        "digest", "bundle", col("witness").alias("locator")
    ).distinct()
    locators_df = materialize(
        candidates_df.withColumn("is_hit", lit(True))
        .drop("witness")
        .unionByName(
            references_df.withColumn("is_hit", lit(False)), allowMissingColumns=True
        )
    )
    files = locators_df.select("locator.file").distinct().collect()
    paths = (escape_glob(unquote(row.file)) for row in files)
    source_df = candidates_df.sparkSession.read.schema(_DOCS_SCHEMA).parquet(*paths)
    texts_df = source_df.select(_row_locator(), null_to_empty("text").alias("text"))
    texts_df = lookup_join(
        texts_df, locators_df.select("locator").distinct(), "locator", "left_semi"
    )
    reference_first_window = Window.partitionBy("digest", "bundle").orderBy("is_hit")
    return (
        texts_df.join(locators_df, "locator")
        .withColumn("expected", first("text").over(reference_first_window))
        .filter("text != expected")
        .select("digest", "doc_id", "locator", "text")
    )


def _resolve_collisions(results_df: DataFrame, collisions_df: DataFrame) -> DataFrame:
    """Recompute duplicate groups by exact text for digests that have hash collisions."""
    colliding_digests_df = collisions_df.select("digest").distinct()
    affected_df = lookup_join(results_df, colliding_digests_df, "digest", "left_semi")
    affected_df = affected_df.join(
        collisions_df.select("locator", "text"), "locator", "left"
    )
    groups_df = affected_df.groupBy(null_safe_key("digest", "text")).agg(
        F.max(struct("doc_id", "locator")).alias("keeper"),
        count("*").alias("group_size"),
    )
    resolved_df = left_join_lookup(
        affected_df, null_safe_key("digest", "text"), groups_df
    ).drop("text")
    return lookup_join(
        results_df, colliding_digests_df, "digest", "left_anti"
    ).unionByName(resolved_df)
