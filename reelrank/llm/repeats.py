"""Exact, corpus-wide substring deduplication: remove passages found in an earlier document.

The corpus is too large to index in one task, so it is partitioned into groups that co-locate all
occurrences of a substring:

1. Each substring of the minimum length has an anchor, its k-gram with the smallest hash. Equal
   substrings have equal anchors, so a substring with a unique anchor cannot be a duplicate.
2. The remaining substrings are grouped by the text that owns their anchor. Consecutive substrings
   with the same owner are merged into one passage, so a long duplicate is shuffled only once.
3. Each task finds the equal substrings in its groups using a Burrows-Wheeler transform.

Oversized groups are split by salting. Each subgroup is deduplicated locally, and only its first
occurrences go on to the next pass. Hashes only route substrings; matches are decided on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from reelrank import settings
from reelrank.kernels.arrays import find_runs
from reelrank.llm.columns import left_join_lookup, distinct_rows, null_safe_key, utf8
from reelrank.llm.kernels import buffers
from reelrank.llm.kernels.burrows_wheeler import equal_string_classes
from reelrank.llm.kernels.winnowing import Winnower
from reelrank.llm.tally import BYTES_PER_HASH, HashCounts, map_with_tally
from reelrank.operators.joins import lookup_join
from reelrank.sources.scratch import materialize_with_cleanup, materialize

_MAX_ID = (1 << 63) - 1
_STRINGS_PER_CHUNK = 1 << 14
_INDEX_BYTES = 1 << 17
# Approximate overhead of shuffling and sorting one passage, expressed in payload bytes.
_BYTES_PER_PASSAGE = 128
_POSITION_COLUMNS = ("rank", "text_hash", "start")
_CHUNKS_SCHEMA = "rank bigint, text_hash bigint, start bigint, data binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, group_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs under a smaller ``doc_id``.

    Adds ``removed``, the maximal removed spans (``start``, ``end``; UTF-8 bytes, end exclusive),
    and ``kept``, the remaining bytes, which are binary because a span can split a character.
    Substrings are matched against the original input and never cross documents. Null text is
    treated as empty, and duplicates within a document are kept. Rows with the same id are not
    deduplicated against each other, and null ids sort last.

    ``group_bytes`` is the size threshold for splitting a group of passages. It does not affect
    the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("rank")
    text_hash = xxhash64("text").alias("text_hash")
    texts = docs.select(rank, text_hash, utf8("text").alias("data"))
    spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_repeated_spans(texts, min_bytes, group_bytes)
    )
    deduplicated = _remove_spans(utf8("text"), col("removed"))
    return left_join_lookup(docs, null_safe_key(rank, text_hash), spans).withColumns(
        {"removed": deduplicated["removed"], "kept": deduplicated["kept"]}
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, group_bytes: int
) -> DataFrame:
    """Return the spans to remove for each text that has duplicates. Spans may overlap."""
    chunks = _split_into_chunks(distinct_rows(texts, "rank"), min_bytes)
    n_bytes = _total_bytes(chunks)
    anchor_length = (min_bytes + 1) // 2
    duplicate_dfs = []
    while n_bytes or not duplicate_dfs:
        passages = materialize(
            _find_shared_passages(chunks, n_bytes, min_bytes, anchor_length)
        )
        spans = materialize(_search_passages(passages, min_bytes, group_bytes))
        duplicate_dfs.append(spans.filter("data IS NULL"))
        chunks = spans.filter("data IS NOT NULL").drop("end")
        # Later passes anchor on the full substring to break up groups caused by a frequent k-gram.
        n_bytes = _total_bytes(chunks)
        anchor_length = min_bytes
        group_bytes = 4 * group_bytes
    return (
        reduce(DataFrame.union, duplicate_dfs)
        .groupBy(null_safe_key("rank", "text_hash").alias("key"))
        .agg(collect_set(struct("start", "end")).alias("removed"))
    )


def _total_bytes(chunks: DataFrame) -> int:
    return chunks.agg(F.sum(length("data"))).first()[0] or 0


def _split_into_chunks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping chunks so each ``min_bytes`` substring lies in exactly one."""
    last_start = greatest(length("data") - min_bytes, lit(0))
    starts = explode(sequence(lit(0), last_start, lit(_STRINGS_PER_CHUNK)))
    chunk = substring("data", col("start") + 1, _STRINGS_PER_CHUNK + min_bytes - 1)
    return (
        texts.withColumn("start", starts)
        .withColumns({"data": chunk, "start": col("start").cast("long")})
        .filter(length("data") >= min_bytes)
    )


def _find_shared_passages(
    chunks: DataFrame, n_bytes: int, min_bytes: int, anchor_length: int
) -> DataFrame:
    """Return runs of consecutive substrings whose anchors are shared and have the same ``owner``."""
    window = min_bytes - anchor_length + 1

    def select_anchors(block: pa.Table) -> list[tuple[np.ndarray, ...]]:
        winnower = Winnower(anchor_length, window)
        return [
            winnower.select(data)
            for data in buffers.split(*buffers.unpack(block["data"]))
        ]

    def get_distinct_anchors(block: pa.Table) -> list[np.ndarray]:
        return [buffers.sorted_unique(hashes) for hashes, _, _ in select_anchors(block)]

    def extract_passages(block: pa.Table, hash_counts: HashCounts) -> pa.Table:
        hashes, _, starts = zip(*select_anchors(block))
        starts, bounds = buffers.flatten(starts, np.int64)
        rows = np.repeat(np.arange(len(block)), np.diff(bounds))
        ends = np.roll(starts, -1)
        ends[bounds[1:] - 1] = np.diff(buffers.unpack(block["data"])[1]) - min_bytes + 1

        owners = hash_counts.owners(np.concatenate(hashes))
        run_starts, run_lengths = find_runs(rows << 33 | owners + 1)
        run_starts, run_lengths = (
            run_starts[owners[run_starts] >= 0],
            run_lengths[owners[run_starts] >= 0],
        )
        n_bytes = (
            ends[run_starts + run_lengths - 1] - starts[run_starts] + min_bytes - 1
        )
        passages = _slice_chunks(block, rows[run_starts], starts[run_starts], n_bytes)
        return passages.append_column("owner", pa.array(owners[run_starts]))

    keyed = chunks.withColumn("row_hash", xxhash64(*_POSITION_COLUMNS))
    schema = f"{_CHUNKS_SCHEMA}, owner bigint"
    # Winnowing with window w selects about 2 / (w + 1) of the k-grams; at w = 1 the hashes are
    # larger than the text.
    n_bytes = max(n_bytes, BYTES_PER_HASH * 2 * n_bytes // (window + 1))
    return map_with_tally(
        keyed, n_bytes, get_distinct_anchors, extract_passages, schema, with_owners=True
    )


def _search_passages(
    passages: DataFrame, min_bytes: int, group_bytes: int
) -> DataFrame:
    """Return (``start``, ``end``) spans. ``data`` is null for duplicates and set if unresolved."""
    n_parts = ceil(F.sum(length("data") + _BYTES_PER_PASSAGE) / group_bytes).alias(
        "n_parts"
    )
    oversized = passages.groupBy("owner").agg(n_parts).filter("n_parts > 1")
    salt = pmod(xxhash64(*_POSITION_COLUMNS), "n_parts")
    group = xxhash64("owner", salt).alias("group")
    is_split = salt.isNotNull().alias("is_split")
    grouped = lookup_join(passages, oversized, "owner", "left").select(
        *_POSITION_COLUMNS, "data", group, is_split
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in buffers.rebatch_by_key(batches, "group"):
            bounds = np.append(find_runs(table["group"].to_numpy())[0], len(table))
            _, offsets = buffers.unpack(table["data"])
            for group_slice in buffers.iter_slices_by_size(
                offsets[bounds], _INDEX_BYTES
            ):
                block = table[bounds[group_slice.start] : bounds[group_slice.stop]]
                yield from _classify_spans(block, min_bytes).to_batches()

    n_tasks = settings.get_max_tasks(passages.sparkSession)
    return (
        grouped.repartition(n_tasks, "group")
        .sortWithinPartitions("group")
        .mapInArrow(search_partition, f"{_CHUNKS_SCHEMA}, end bigint")
    )


def _classify_spans(block: pa.Table, min_bytes: int) -> pa.Table:
    """Return the block's duplicate and unresolved spans. Identical passages are indexed once."""
    encoded = block["data"].combine_chunks().dictionary_encode()
    data, offsets = buffers.unpack(encoded.dictionary)
    dict_indices = encoded.indices.to_numpy()
    n_substrings = np.diff(offsets)[dict_indices] - min_bytes + 1
    classes = equal_string_classes(data, min_bytes)[
        buffers.concat_ranges(offsets[dict_indices], n_substrings)
    ]

    rows = np.repeat(np.arange(len(block)), n_substrings)
    ranks = block["rank"].to_numpy()[rows]
    min_ranks = np.full(len(data), _MAX_ID)
    np.minimum.at(min_ranks, classes, ranks)
    is_duplicate = min_ranks[classes] < ranks

    run_starts, run_lengths = find_runs(2 * rows + is_duplicate)
    should_emit = (
        is_duplicate[run_starts] | block["is_split"].to_numpy()[rows[run_starts]]
    )
    run_starts = run_starts[should_emit]
    n_bytes = run_lengths[should_emit] + min_bytes - 1
    starts = run_starts - buffers.sizes_to_offsets(n_substrings)[rows[run_starts]]
    spans = _slice_chunks(
        block, rows[run_starts], starts, np.where(is_duplicate[run_starts], 0, n_bytes)
    )
    return spans.append_column("end", pa.array(spans["start"].to_numpy() + n_bytes))


def _slice_chunks(
    block: pa.Table, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Return slices of the block's chunks as new chunks. Empty slices have null ``data``."""
    data, offsets = buffers.unpack(block["data"])
    buffer = data.tobytes()
    byte_offsets = (offsets[rows] + starts).tolist()
    slices = [
        buffer[offset : offset + size] or None
        for offset, size in zip(byte_offsets, sizes.tolist())
    ]
    return pa.table(
        {
            "rank": block["rank"].take(rows),
            "text_hash": block["text_hash"].take(rows),
            "start": block["start"].to_numpy()[rows] + starts,
            "data": pa.array(slices, pa.binary()),
        }
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    @arrow_udf("removed array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans_udf(
        texts: pa.Array, all_starts: pa.Array, all_ends: pa.Array
    ) -> pa.Array:
        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        rows = [
            _merge_and_remove_spans(text.as_py(), sorted(zip(starts or (), ends or ())))
            for text, starts, ends in zip(
                texts, all_starts.to_pylist(), all_ends.to_pylist()
            )
        ]
        return pa.array(
            rows, pa.struct([("removed", pa.list_(span_type)), ("kept", pa.binary())])
        )

    return remove_spans_udf(data, spans["start"], spans["end"])


def _merge_and_remove_spans(
    text: bytes, spans: list[tuple[int, int]]
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge sorted spans that overlap or are adjacent, and return them with the remaining text."""
    merged, kept_segments, prev_end = [], [], 0
    for start, end in spans:
        if merged and start <= prev_end:
            start = merged.pop()[0]
        else:
            kept_segments.append(text[prev_end:start])
        prev_end = max(prev_end, end)
        merged.append((start, prev_end))
    return merged, b"".join([*kept_segments, text[prev_end:]])
