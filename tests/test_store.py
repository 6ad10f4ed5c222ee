"""Tests for atomic commits and snapshot isolation in the table store."""

import shutil

import pytest

from reelrank.sources import store as store_module
from reelrank.sources.files import JsonLog
from reelrank.sources.scratch import CHECKPOINT_DIR, materialize
from reelrank.sources.store import Store
from tests.helpers import collect_sorted_rows


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id bigint, value string"
    ).coalesce(1)


def test_failed_commit_leaves_tables_unchanged(store, table):
    with store.commit() as commit:
        commit.replace("first", table((1, "old")))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("first", table((1, "new")))
        commit.replace("second", table((2, "new")))
        assert collect_sorted_rows(commit.read("first")) == [(1, "new")]
        assert collect_sorted_rows(store.read("first")) == [(1, "old")]
        raise KeyboardInterrupt

    assert collect_sorted_rows(store.read("first")) == [(1, "old")]
    assert "second" not in store.snapshot()


def test_reader_keeps_snapshot_when_table_is_replaced(store, table):
    with store.commit() as commit:
        commit.replace("things", table((1, "old")))
    snapshot_df = store.read("things")
    with store.commit() as commit:
        commit.replace("things", table((2, "new")))

    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(store.snapshot(1).read("things"))
        == [(1, "old")]
    )
    assert collect_sorted_rows(store.read("things")) == [(2, "new")]


def test_append_resolves_columns_by_name_and_casts_to_table_schema(spark, store, table):
    with store.commit() as commit:
        commit.append("things", table((1, "a")))
        commit.append(
            "things",
            spark.createDataFrame([("b", 2, 0)], "value string, id int, x int"),
        )
    assert store.read("things").dtypes == [("id", "bigint"), ("value", "string")]
    assert collect_sorted_rows(store.read("things")) == [(1, "a"), (2, "b")]


def test_upsert_replaces_all_rows_with_matching_key(store, table):
    with store.commit() as commit:
        commit.replace("things", table((1, "a"), (1, "b"), (2, "c"), (3, "d")))
        commit.upsert("things", table((1, "e"), (2, "f"), (2, "g")), ["id"])
        commit.upsert("things", table((1, "h"), (4, "i")), ["id"])
    merged = collect_sorted_rows(store.read("things"))
    assert merged == [(1, "h"), (2, "f"), (2, "g"), (3, "d"), (4, "i")]
    store.compact("things")
    assert collect_sorted_rows(store.read("things")) == merged


def test_small_file_compaction_preserves_rows(store, table, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_AFTER", 3)
    for i in range(11):
        with store.commit() as commit:
            files = commit.write(table((i % 4, str(i))))
            commit.append("log", files)
            commit.upsert("latest", files, ["id"])

    assert collect_sorted_rows(store.read("log")) == sorted(
        (i % 4, str(i)) for i in range(11)
    )
    assert collect_sorted_rows(store.read("latest")) == [
        (0, "8"),
        (1, "9"),
        (2, "10"),
        (3, "7"),
    ]
    assert len({path.rsplit("/", 1)[0] for path in store.read("log").inputFiles()}) == 3


def test_concurrent_write_conflict_fails_later_commit(spark, store, table):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.replace("things", table((1, "slow")))
        with Store(spark, store.path).commit() as fast_commit:
            fast_commit.replace("things", table((1, "quick")))
    assert collect_sorted_rows(store.read("things")) == [(1, "quick")]


def test_copied_store_reads_its_own_files(spark, store, table, tmp_path):
    with store.commit() as commit:
        commit.replace("things", table((1, "a")))
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "my copy"))
    )
    assert collect_sorted_rows(copied_store.read("things")) == [(1, "a")]
    assert all(
        "copy/data/" in path for path in copied_store.read("things").inputFiles()
    )


def test_reading_missing_table_raises_unless_schema_is_given(store):
    with pytest.raises(LookupError, match="things"):
        store.read("things")
    assert store.read("things", or_empty="id bigint").count() == 0


def test_reopened_log_returns_latest_record(spark, tmp_path):
    for number in range(1, 12):
        JsonLog(spark, str(tmp_path)).append({"number": number})
        assert JsonLog(spark, str(tmp_path)).latest() == {"number": number}


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in path for path in files)
