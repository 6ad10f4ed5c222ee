"""Byte-level BPE encoding and decoding with a published rank table. No shuffle is required."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.types import ArrayType, IntegerType, StructType

from reelrank.llm.columns import set_default_batch_size
from reelrank.llm.kernels.buffers import (
    as_lists,
    sizes_to_offsets,
    pack,
    concat_ranges,
    iter_slices_by_size,
    unpack,
)
from reelrank.llm.kernels.token_tree import TokenTree

# The GPT-2 pre-tokenization pattern. Each match is a word, and no token spans two words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTES_PER_STEP = 1 << 22
_TOKENS_PER_CHUNK = 1 << 20
_CACHE_BYTES = 1 << 24
_DECODING_FAN_IN = 32
_ROUND_TRIP_SCHEMA = (
    StructType()
    .add("ids", ArrayType(IntegerType()))
    .add("packed", "binary")
    .add("decoded", "binary")
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file with one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """BPE column functions for one vocabulary, which is broadcast once and has no special tokens."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        set_default_batch_size(spark)
        self._codec = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array.

        Runs in near-linear time for words of any length.
        """
        codec_broadcast = self._codec

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _Codec.of(codec_broadcast.value).encode(texts)

        # Spark re-evaluates a bare UDF for each UDF that consumes it. Coalesce prevents chaining.
        return coalesce(encode(text), F.array().cast("array<int>"))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids."""
        codec_broadcast = self._codec

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return _Codec.of(codec_broadcast.value).decode(id_lists)

        return decode(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its token ``ids``, the ``packed`` ids and the ``decoded`` bytes.

        ``packed`` uses the standard training file layout of little-endian unsigned 32-bit integers.
        One worker computes all three columns a few megabytes at a time, which uses far less memory
        than chaining :meth:`encode` and :meth:`decode`.
        """
        codec_broadcast = self._codec
        passthrough = struct("*").withField("text", lit(0)).alias("others")
        input_df = docs.drop(*_ROUND_TRIP_SCHEMA.names).select("text", passthrough)

        def round_trip_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = _Codec.of(codec_broadcast.value)
            for batch in batches:
                sizes = pc.binary_length(batch["text"]).fill_null(0)
                for row_slice in iter_slices_by_size(
                    sizes_to_offsets(sizes), _BYTES_PER_STEP
                ):
                    ids = codec.encode(batch["text"][row_slice])
                    packed = pack(
                        ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
                    )
                    columns = [
                        batch["others"][row_slice],
                        ids,
                        packed,
                        codec.decode(ids),
                    ]
                    yield pa.record_batch(
                        columns, ["others", *_ROUND_TRIP_SCHEMA.names]
                    )

        encoded_df = input_df.mapInArrow(
            round_trip_batches,
            StructType([input_df.schema["others"], *_ROUND_TRIP_SCHEMA]),
        )
        return encoded_df.select("others.*", *_ROUND_TRIP_SCHEMA.names).drop("text")


class _Codec:
    """Per-worker lookup tables and a bounded cache of encoded chunks."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._words_of = regex.compile(SPLIT_PATTERN).findall
        self._known = self._encodings = pa.array([], pa.binary())

    @classmethod
    def of(cls, broadcast_value: dict) -> _Codec:
        """Get or create the codec cached in the broadcast value, which workers reuse across tasks."""
        if "codec" not in broadcast_value:
            broadcast_value["codec"] = cls(broadcast_value["ranks"])
        return broadcast_value["codec"]

    @cached_property
    def _tree(self) -> TokenTree:
        return TokenTree(self._ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        tokens = [b""] * (max(self._ranks.values()) + 2)
        for token, rank in self._ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        row_slices = iter_slices_by_size(unpack(texts)[1], _BYTES_PER_STEP)
        return pa.concat_arrays(
            [self._encode_step(*unpack(texts[row_slice])) for row_slice in row_slices]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        row_slices = iter_slices_by_size(sizes_to_offsets(sizes), _TOKENS_PER_CHUNK)
        return pa.concat_arrays(
            [
                self._decode_step(id_lists[row_slice], sizes[row_slice])
                for row_slice in row_slices
            ]
        )

    def _encode_step(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Split texts into chunks and encode each distinct chunk once. A space before
        non-whitespace always starts a word, so splitting there is safe and yields many repeats.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero((data[:-1] == 0x20) & (data[1:] > 0x20))
        is_boundary[space_indices] = ~np.isin(
            data[space_indices + 1], _WIDE_SPACE_LEADS
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        if self._known.nbytes + self._encodings.nbytes > _CACHE_BYTES:
            # Frequent chunks tend to appear early, so evict the newer half of the cache.
            half = len(self._known) // 2
            self._known, self._encodings = self._known[:half], self._encodings[:half]
        n_cached = len(self._known)
        chunks = pa.concat_arrays(
            [self._known, pack(data, boundaries)]
        ).dictionary_encode()
        new_chunks = chunks.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        new_encodings = pa.array(
            [self._encode_chunk(chunk) for chunk in new_chunks], pa.binary()
        )
        self._known = chunks.dictionary
        self._encodings = pa.concat_arrays([self._encodings, new_encodings])

        ids, id_offsets = unpack(
            self._encodings.take(chunks.indices[n_cached:]), np.int32
        )
        return as_lists(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = array("i")
        for word in self._words_of(chunk.decode(errors="surrogateescape")):
            ids.extend(self._tree.encode(word.encode(errors="surrogateescape")))
        return ids.tobytes()

    def _decode_step(self, id_lists: pa.Array, sizes: np.ndarray) -> pa.Array:
        """Concatenate each row's tokens into a single value using a tree reduction."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        nodes = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        while (sizes != 1).any():
            n_parents = np.maximum(-(-sizes // _DECODING_FAN_IN), 1)
            parent_indices = concat_ranges(np.zeros(len(sizes), np.int64), n_parents)
            starts = (
                np.repeat(sizes_to_offsets(sizes)[:-1], n_parents)
                + parent_indices * _DECODING_FAN_IN
            )
            nodes = pc.binary_join(as_lists(nodes, np.append(starts, len(nodes))), b"")
            sizes = n_parents
        return nodes
