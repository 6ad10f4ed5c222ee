"""Tests for streaming exact deduplication. All texts are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from reelrank.llm import exact, queries, queries_sql
from reelrank.llm.columns import null_to_empty, sha256
from reelrank.session import configured
from reelrank.sources.files import JsonLog
from tests.helpers import PARTITIONED_PLANS_CONF
from tests.llm.helpers import (
    assert_matches_sql,
    sort_rows,
    prose,
    table,
    with_extra_columns,
)

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def _length_digest(text):
    """Use the text length as a digest to force hash collisions."""
    return length(null_to_empty(text)).cast("string")


@pytest.mark.parametrize("digest", [sha256, _length_digest])
def test_stream_recovers_state_on_restart_and_handles_hash_collisions(
    spark, store, tmp_path, digest
):
    input_dir = str(tmp_path / "in box")

    def append_batch(rows):
        table(spark, rows).coalesce(1).write.mode("append").parquet(input_dir)

    def run_stream():
        query = exact.start_dedup_stream(store, input_dir, digest=digest)
        query.awaitTermination()
        return query

    append_batch([(5, "aa"), (2, "bb"), (3, "c")])
    run_stream()
    append_batch([(9, "aa"), (1, "bb"), (4, "cc")])
    with patch.object(JsonLog, "write", side_effect=OSError("simulated stop")):
        with pytest.raises(StreamingQueryException, match="simulated stop"):
            run_stream()
    append_batch([(7, "aa"), (8, "d")])
    (state_operator,) = run_stream().lastProgress.stateOperators

    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert sort_rows(
        exact.read_dedup_results(store).select(*DECISION_COLUMNS)
    ) == sort_rows(
        [
            (5, 9, 3, False),
            (9, 9, 3, True),
            (7, 9, 3, False),
            (2, 2, 2, True),
            (1, 2, 2, False),
        ]
        + [(3, 3, 1, True), (4, 4, 1, True), (8, 8, 1, True)]
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "A"),
        (4, "a"),
        (5, "a "),
        (None, "a"),
        (None, "only"),
    ]
    docs = table(spark, [*rows, (6, long_text), (6, long_text), (7, f"{long_text}.")])
    docs = with_extra_columns(docs, "digest locator kept keep_id group_size _metadata")
    assert sort_rows(
        exact.find_duplicates(docs).select(*DECISION_COLUMNS)
    ) == sort_rows(
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 4, 2, True),
            (5, 5, 1, True),
        ]
        + [
            (None, 4, 2, False),
            (None, None, 1, True),
            (6, 6, 2, False),
            (6, 6, 2, True),
        ]
        + [(7, 7, 1, True)]
    )
    deduped = exact.drop_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sort_rows(deduped.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in (2, 3, 4, 5, None, 6, 7)
    )
    assert exact.find_duplicates(docs.limit(0)).count() == 0


def test_deduplicates_skewed_input(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    with configured(spark, PARTITIONED_PLANS_CONF):
        deduped = exact.drop_duplicates(docs)
        assert deduped.count() == 2_001 and sort_rows(deduped.filter("text = '0'")) == [
            (2_997, "0")
        ]


def test_respects_filter_on_file_backed_dataframe(spark, site_dir):
    docs = queries.read_table(spark, site_dir, "documents").filter("doc_id < 50")
    assert exact.find_duplicates(docs).count() == docs.count()


def test_query_matches_reference_sql(spark, site_dir):
    result = queries.exact_duplicates(spark, site_dir)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, site_dir)
