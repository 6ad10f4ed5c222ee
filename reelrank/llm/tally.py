"""Distributed hash counting: find which of each text's hashes also occur elsewhere in the corpus.

A text has hundreds of hashes and most are unique, so one row per hash would be several times the
size of the corpus. Instead, texts are partitioned into blocks. Each block sends its distinct hashes
once, in packed messages (reports), to the buckets that count them. Replies list only shared hashes.

With very many buckets, a block would have only one or two hashes per bucket. Counting then becomes
a tree aggregation over several shuffles: an intermediate *combiner* sums the counts from a subset
of blocks for a range of buckets and forwards them as if it were a block. This keeps messages well
batched at any scale, and a receiver gets even a hot hash only once from each of a bounded number
of senders.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from reelrank import settings
from reelrank.kernels.arrays import find_runs
from reelrank.llm.kernels.buffers import flatten, pack, unpack

# Sizes blocks to about ``rows_per_task`` hashes, and at most the same number of bytes of text.
BYTES_PER_HASH = 8

_BLOCKS_PER_BUCKET = 2
_HASHES_PER_MESSAGE = 32
_MIN_FAN_OUT = 32
_MESSAGE_SCHEMA = (
    "sender bigint, receiver bigint, tags binary, counts binary, owners binary"
)
_BUCKET_SHIFT = np.uint64(32)


class HashCounts:
    """Corpus-wide counts and owners for the hashes of one block.

    Within a bucket, a hash is identified by 32 bits. Colliding hashes are counted together, but
    consistently across blocks, and a hash reported as unique is guaranteed to be unique.
    """

    def __init__(self, replies: pa.Table, n_buckets: int, width: int) -> None:
        replies = replies.sort_by("receiver")
        counts, owners = _unpack_counts_and_owners(replies)
        self._n_buckets = n_buckets
        self._slots = np.append(_unpack_slots(replies, width)[0], ~np.uint64(0))
        self._counts = np.append(counts, 1)
        self._owners = np.append(owners, -1)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of rows that contain each hash."""
        return self._counts[self._places(hashes)]

    def owners(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of a representative row for each hash, or -1 if the hash is not shared.

        Hashes that occur in the same rows have the same owner.
        """
        return self._owners[self._places(hashes)]

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        slots = _hashes_to_slots(hashes, self._n_buckets)
        indices = np.searchsorted(self._slots, slots)
        return np.where(self._slots[indices] == slots, indices, -1)


def map_with_tally(
    df: DataFrame,
    n_bytes: int,
    hash_fn: Callable[[pa.Table], list[np.ndarray]],
    map_fn: Callable[[pa.Table, HashCounts], pa.Table],
    schema: str,
    with_owners: bool = False,
) -> DataFrame:
    """Count hashes across all rows, then apply ``map_fn`` to each block and its hash counts.

    ``df`` must have a uniformly distributed 64-bit ``row_hash``. ``n_bytes`` is the size of its
    texts or of their hashes, whichever is larger. ``hash_fn`` returns the distinct hashes of each
    row in a block. Both passes reuse the same shuffle of ``df``.
    """
    spark = df.sparkSession
    block_size = settings.rows_per_task(spark)
    n_blocks = max(math.ceil(n_bytes / (BYTES_PER_HASH * block_size)), 1)
    n_buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
    n_tasks = min(n_blocks, settings.get_max_tasks(spark))
    widths = receiver_widths(
        n_buckets, max(block_size // _HASHES_PER_MESSAGE, _MIN_FAN_OUT)
    )

    def build_reports(block: pa.Table) -> pa.Table:
        partial_counts = _count_block(block, hash_fn(block), n_buckets, with_owners)
        return _route_messages(block["block"][0].as_py(), widths[0], *partial_counts)

    def map_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        return map_fn(block, HashCounts(replies, n_buckets, widths[0]))

    blocks = df.withColumn("block", pmod("row_hash", n_blocks)).repartition(
        n_tasks, "block"
    )
    reports = blocks.groupBy("block").applyInArrow(build_reports, _MESSAGE_SCHEMA)
    replies = _aggregate_shared_hashes(reports, widths, n_buckets, n_tasks)
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(map_block, schema)
    )


def receiver_widths(n_buckets: int, fan_out: int) -> list[int]:
    """Return the number of buckets per receiver for each shuffle stage, ending with 1.

    Uses the fewest shuffles in which no sender emits more than ``fan_out`` messages.
    """
    n_shuffles = 1
    while fan_out**n_shuffles < n_buckets:
        n_shuffles += 1
    balanced_fan_out = min(math.ceil(n_buckets ** (1 / n_shuffles)), fan_out)
    return [balanced_fan_out**power for power in reversed(range(n_shuffles))]


def _aggregate_shared_hashes(
    reports: DataFrame, widths: Sequence[int], n_buckets: int, n_tasks: int
) -> DataFrame:
    """Return each report's shared hashes with their global counts, partitioned by sender."""
    width, *remaining_widths = widths
    by_receiver = reports.repartition(n_tasks, "receiver").groupBy("receiver")
    if not remaining_widths:
        return by_receiver.applyInArrow(_count_bucket, _MESSAGE_SCHEMA).repartition(
            n_tasks, "sender"
        )

    def combine(messages: pa.Table) -> pa.Table:
        slots, _ = _unpack_slots(messages, width)
        order = np.argsort(slots)
        run_starts, _ = find_runs(slots[order])
        merged = slots[order[run_starts]], *_aggregate_runs(messages, order, run_starts)
        return _route_messages(
            messages["receiver"][0].as_py(), remaining_widths[0], *merged
        )

    def propagate_totals(messages: pa.Table, replies: pa.Table) -> pa.Table:
        hash_counts = HashCounts(replies, n_buckets, remaining_widths[0])
        (slots, offsets), (_, owners) = _unpack_slots(
            messages, width
        ), _unpack_counts_and_owners(messages)
        owners = hash_counts.owners(slots) if len(owners) else owners
        return _filter_shared_hashes(
            messages, offsets, slots, hash_counts.counts(slots), owners
        )

    totals = _aggregate_shared_hashes(
        by_receiver.applyInArrow(combine, _MESSAGE_SCHEMA),
        remaining_widths,
        n_buckets,
        n_tasks,
    )
    replies = by_receiver.cogroup(totals.groupBy("sender")).applyInArrow(
        propagate_totals, _MESSAGE_SCHEMA
    )
    return replies.repartition(n_tasks, "sender")


def _hashes_to_slots(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with its bucket id. The mapping is idempotent."""
    buckets = (hashes >> _BUCKET_SHIFT) % np.uint64(n_buckets)
    return buckets << _BUCKET_SHIFT | hashes.astype(np.uint32)


def _count_block(
    block: pa.Table, hash_sets: list[np.ndarray], n_buckets: int, with_owners: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct slots in ascending order, with their counts and owners."""
    hashes, offsets = flatten(hash_sets, np.uint64)
    slots = _hashes_to_slots(hashes, n_buckets)
    order = np.argsort(slots) if with_owners else None
    slots = slots[order] if with_owners else np.sort(slots)
    run_starts, counts = find_runs(slots)
    owners = np.empty(0, np.uint32)
    if with_owners:
        row_ids = (block["row_hash"].to_numpy() >> 32).astype(np.uint32)
        owners = np.minimum.reduceat(
            np.repeat(row_ids, np.diff(offsets))[order], run_starts
        )
    return slots[run_starts], counts, owners


def _count_bucket(reports: pa.Table) -> pa.Table:
    tags, offsets = unpack(reports["tags"], np.uint32)
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    indexed_tags = np.sort(
        tags.astype(np.uint64) << _BUCKET_SHIFT | np.arange(len(tags), dtype=np.uint64)
    )
    order = indexed_tags.astype(np.uint32).astype(np.int64)
    run_starts, run_lengths = find_runs(indexed_tags >> _BUCKET_SHIFT)
    run_ids = np.empty(len(tags), np.int64)
    run_ids[order] = np.repeat(np.arange(len(run_starts)), run_lengths)
    totals, owners = _aggregate_runs(reports, order, run_starts)
    owners = owners[run_ids] if len(owners) else owners
    return _filter_shared_hashes(reports, offsets, tags, totals[run_ids], owners)


def _aggregate_runs(
    reports: pa.Table, order: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count and minimum owner of each run of equal hashes, sorted by ``order``."""
    counts, owners = _unpack_counts_and_owners(reports)
    totals = np.add.reduceat(counts[order], run_starts, dtype=np.int64).clip(
        max=(1 << 32) - 1
    )
    return totals, (
        np.minimum.reduceat(owners[order], run_starts) if len(owners) else owners
    )


def _route_messages(
    sender: int, width: int, slots: np.ndarray, *value_columns: np.ndarray
) -> pa.Table:
    """Build one message per range of ``width`` buckets. Each range has ``width`` receivers."""
    range_ids = (slots >> _BUCKET_SHIFT).astype(np.int64) // width
    starts, _ = find_runs(range_ids)
    receivers = range_ids[starts] * width + sender % width
    tags = slots if width > 1 else slots.astype(np.uint32)
    bounds = np.append(starts, len(slots))
    return _build_messages(
        np.full(len(starts), sender), receivers, bounds, tags, *value_columns
    )


def _filter_shared_hashes(
    reports: pa.Table,
    offsets: np.ndarray,
    tags: np.ndarray,
    totals: np.ndarray,
    owners: np.ndarray,
) -> pa.Table:
    """Drop unique hashes from the reports and attach global counts and owners to the rest."""
    shared = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(shared, offsets)
    columns = tags[shared], totals[shared], owners[shared] if len(owners) else owners
    replies = _build_messages(reports["sender"], reports["receiver"], bounds, *columns)
    return replies.filter(np.diff(bounds) > 0)


def _build_messages(
    senders, receivers, bounds: np.ndarray, tags: np.ndarray, *value_columns
) -> pa.Table:
    columns = [tags, *(column.astype(np.uint32) for column in value_columns)]
    packed = (pack(column, bounds.clip(max=len(column))) for column in columns)
    names = ["sender", "receiver", "tags", "counts", "owners"]
    return pa.table([senders, receivers, *packed], names)


def _unpack_slots(messages: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and message offsets. Combiners get full slots, buckets the low 32 bits."""
    if width > 1:
        return unpack(messages["tags"], np.uint64)
    tags, offsets = unpack(messages["tags"], np.uint32)
    buckets = messages["receiver"].to_numpy().astype(np.uint64)
    return np.repeat(buckets << _BUCKET_SHIFT, np.diff(offsets)) | tags, offsets


def _unpack_counts_and_owners(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts and owners. The owners array is empty unless owners were requested."""
    return (
        unpack(messages["counts"], np.uint32)[0],
        unpack(messages["owners"], np.uint32)[0],
    )
