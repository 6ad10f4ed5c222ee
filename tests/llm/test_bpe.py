"""Tests for byte-level BPE, using tiktoken as the reference. All texts are synthetic."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import bpe, queries
from reelrank.llm.bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from reelrank.llm.kernels.token_tree import TokenTree
from tests.llm.brute_force import sha256
from tests.llm.helpers import sort_rows, prose, table, with_extra_columns

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def _make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True), st.integers(0, 2**32)
)
def test_token_tree_matches_tiktoken_for_arbitrary_ranks(merges, seed):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(merges, 256)
    }
    rng, tree = random.Random(seed), TokenTree(ranks)
    word = "".join(rng.choices("ab", [9, rng.choice([1, 9])], k=rng.randrange(150)))
    assert list(tree.encode(word.encode())) == _make_reference_encoder(ranks, ".+")(
        word
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000",
        "  ",
        "'s",
        "'ll",
        "'",
        "é",
        "語",
        "🎬",
        "\0",
    ]
    fragments += ["the", "A", "7", "²", "!", "—", "«", "e\u0301", "あ", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    texts += [
        None,
        "",
        "same",
        "same",
        prose(1, 50_000),
        prose(2, 3_000).replace(" ", ""),
    ]
    texts += [symbol * 10_001 for symbol in "a -語"]
    tokenizer = ByteBpe(spark, ranks)
    encode = _make_reference_encoder(ranks)
    docs = with_extra_columns(table(spark, enumerate(texts)), "ids")
    docs = docs.withColumn("ids", tokenizer.encode("text"))

    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert sort_rows(
        docs.select("doc_id", "ids", tokenizer.decode("ids"))
    ) == sort_rows(expected)
    assert sort_rows(
        tokenizer.round_trip(docs).select("doc_id", "ids", "decoded")
    ) == sort_rows(expected)
    assert tokenizer.round_trip(docs.limit(0)).count() == 0
    assert sort_rows(table(spark, [(1, None)]).select(tokenizer.encode("text"))) == [
        ([],)
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [104, None, -1, 999, 105])]
    encoded = table(spark, rows, "id int, ids array<int>")
    decoded = encoded.select("id", ByteBpe(spark, BYTE_RANKS).decode("ids"))
    assert sort_rows(decoded) == [(1, b""), (2, b""), (3, b"hi")]
    with pytest.raises(ValueError):
        ByteBpe(spark, {b"a": 0})


def test_query_matches_tiktoken_on_sample_corpus(spark, site_dir, documents, ranks):
    encode = _make_reference_encoder(ranks)
    result = queries.token_round_trip(spark, site_dir)
    expected = [
        (doc["doc_id"], len(ids), sha256(ids.tobytes()), sha256(doc["text"].encode()))
        for doc in documents
        for ids in [np.array(encode(doc["text"]), "<u4")]
    ]
    assert sort_rows(result) == sort_rows(expected)


def test_encode_is_evaluated_once_when_chained_with_decode(spark, capsys):
    tokenizer = ByteBpe(spark, BYTE_RANKS)
    ids = tokenizer.encode("text")
    table(spark, [(1, "a")]).select(
        ids.alias("a"), tokenizer.decode(ids).alias("b")
    ).explain()
    assert capsys.readouterr().out.count("encode(") == 1


def test_full_cache_does_not_change_encoding(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 500)
    monkeypatch.setattr(bpe, "_BYTES_PER_STEP", 300)
    texts = [prose(seed % 7, 40) for seed in range(30)]
    assert bpe._Codec(ranks).encode(pa.array(texts)).to_pylist() == [
        *map(_make_reference_encoder(ranks), texts)
    ]
