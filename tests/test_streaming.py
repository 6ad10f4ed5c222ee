"""Streaming tests for restarts, replayed batches and late data, using synthetic form submissions."""

from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelrank import schemas
from reelrank.model import TrainingParams
from reelrank.sources.csv import read_lines_stream
from reelrank.sources.dataset import TABLE_SCHEMAS
from reelrank.sources.files import JsonLog
from reelrank.streaming.attribution import track_attributions
from reelrank.streaming.monitors import track_form_health, track_trending
from reelrank.streaming.runner import read_parquet_stream
from reelrank.streaming.sessions import get_current_sessions, track_sessions
from tests.helpers import collect_sorted_rows, measure_rows_read
from tests.sample_data import to_arrow_table

FAST_TRAINING_PARAMS = TrainingParams(n_factors=2, n_sweeps=1)
BASE_TIME = datetime(2025, 1, 1, 12)

INITIAL_RATINGS = [(1, 1, 4.0, 100), (1, 2, None, 101), (2, 1, 5.0, 102)]
FIRST_SUBMISSIONS = [
    (1, "1", "3", "3.0"),
    (2, "1", "2", "1.0"),
    (3, "01", "3", "5"),
    (4, "x", "2", "4"),
]
LATER_SUBMISSIONS = [
    (6, "2", "2", "nan"),
    (7, "9", "99", "7.5"),
    (8, "2", "2", "2"),
    (9, "1", "3", "1"),
]
EXPECTED_OUTCOMES = [
    (1, 1, 3, 3.0, "accepted"),
    (2, 1, 2, 1.0, "duplicate_key"),
    (3, 1, 3, 5.0, "duplicate_key"),
    (4, None, 2, 4.0, "bad_user_id"),
    (6, 2, 2, None, "bad_rating"),
    (7, 9, 99, 7.5, "accepted"),
    (8, 2, 2, 2.0, "accepted"),
    (9, 1, 3, 1.0, "duplicate_key"),
]
FINAL_RATINGS = [*INITIAL_RATINGS, (1, 3, 3.0, 0), (9, 99, 7.5, 0), (2, 2, 2.0, 0)]


class StreamInputDirectory:
    """A streaming source directory for the Parquet files of one input table."""

    def __init__(self, spark, directory, table):
        self._spark = spark
        self._folder = directory
        self._table = table
        self._numbers = count()
        directory.mkdir()

    def receive(self, rows):
        """Write the rows to a new file and return a streaming DataFrame over the directory."""
        pq.write_table(
            to_arrow_table(self._table, rows),
            self._folder / f"{next(self._numbers)}.parquet",
        )
        return self.stream()

    def stream(self, files_per_batch=None):
        schema = TABLE_SCHEMAS[self._table]
        return read_parquet_stream(
            self._spark, str(self._folder), schema, files_per_batch
        )


@pytest.fixture
def posts(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "submissions", "submissions")


@pytest.fixture
def calls(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "requests", "requests")


@pytest.fixture
def site(spark, store):
    with store.commit() as commit:
        commit.replace(
            "ratings", spark.createDataFrame(INITIAL_RATINGS, schemas.RATINGS)
        )
        commit.replace(
            "movies", spark.createDataFrame([(1, "One", "Drama")], schemas.MOVIES)
        )
        commit.replace("links", spark.createDataFrame([(1, 101, 11)], schemas.LINKS))
    return store


def _make_event_time(minutes, micros=0):
    return BASE_TIME + timedelta(minutes=minutes, microseconds=micros)


def _make_submission(seq, user, movie, minutes, rating="4", micros=0):
    return (
        seq,
        str(user),
        str(movie),
        rating,
        _make_event_time(minutes, micros).replace(tzinfo=timezone.utc),
    )


def _make_request(request_id, user, minutes=0):
    return request_id, str(user), _make_event_time(minutes).replace(tzinfo=timezone.utc)


def _run_with_injected_failure(start_query, commits_that_succeed):
    """Run a query that fails just after the given number of commits, or before the first if 0."""
    original_write = JsonLog.write
    commit_counter = count(1)

    def failing_write(log, *args):
        commit_number = next(commit_counter)
        if commit_number <= commits_that_succeed:
            original_write(log, *args)
        if commit_number >= commits_that_succeed:
            raise OSError("simulated stop")

    with patch.object(JsonLog, "write", failing_write):
        with pytest.raises(StreamingQueryException, match="simulated stop"):
            start_query().awaitTermination()


def test_late_submissions_are_counted_in_their_event_time_window(store, posts):
    posts.receive(
        [
            _make_submission(1, 1, 1, 0),
            _make_submission(2, "", "x", 59),
            _make_submission(3, 1, 1, 60 * 24 * 30, "9"),
        ]
    )
    _run_with_injected_failure(
        lambda: track_form_health(posts.stream(), store), commits_that_succeed=1
    )
    posts.receive(
        [
            _make_submission(4, 1, "x", 1),
            _make_submission(5, 1, 1, 2, "?"),
            (6, "1", "1", "4", None),
        ]
    )
    track_form_health(posts.stream(), store).awaitTermination()
    expected = [
        (BASE_TIME, 1, 1, 1, 1, 0),
        (_make_event_time(60 * 24 * 30), 1, 0, 0, 0, 1),
    ]
    assert collect_sorted_rows(store.read("form_health")) == expected


def test_late_submissions_update_earlier_trending_window(store, posts):
    def run_trending(rows):
        track_trending(
            posts.receive(rows), store, k=1, window="6 hours"
        ).awaitTermination()
        return collect_sorted_rows(store.read("trending"))

    next_month_row = _make_event_time(60 * 24 * 30), 1, 5, 1
    first_batch = [
        _make_submission(1, 1, 7, 0),
        _make_submission(2, 1, 8, 1),
        _make_submission(3, 1, 8, 2),
        _make_submission(4, 1, 5, 60 * 24 * 30),
    ]
    assert run_trending(first_batch) == [(BASE_TIME, 1, 7, 1), next_month_row]
    assert run_trending([_make_submission(5, 1, 8, 3)]) == [
        (BASE_TIME, 1, 7, 1),
        next_month_row,
    ]
    assert run_trending([_make_submission(6, 2, 8, 359)]) == [
        (BASE_TIME, 1, 8, 2),
        next_month_row,
    ]


@pytest.mark.parametrize(
    ("track", "table"),
    [(track_form_health, "form_health"), (track_trending, "trending")],
)
def test_max_lateness_prevents_updates_to_closed_windows(store, posts, track, table):
    def run_monitor(rows):
        track(posts.receive(rows), store, max_lateness="2 days").awaitTermination()
        return collect_sorted_rows(store.read(table))

    initial_rows = run_monitor(
        [_make_submission(1, 1, 7, 0), _make_submission(2, 1, 5, 60 * 24 * 30)]
    )
    assert run_monitor([_make_submission(3, 2, 7, 1)]) == initial_rows
    assert run_monitor([_make_submission(4, 2, 5, 60 * 24 * 30)]) != initial_rows


def test_late_submission_merges_two_sessions(store, posts):
    def run_sessionization(rows):
        track_sessions(posts.receive(rows), store).awaitTermination()
        return collect_sorted_rows(get_current_sessions(store.snapshot()))

    spaced_submissions = [
        _make_submission(1, 1, 7, 0, "2"),
        _make_submission(2, 1, 7, 60),
        _make_submission(3, 1, 7, 90, micros=1),
    ]
    unchanged_sessions = [
        (1, _make_event_time(90, 1), _make_event_time(90, 1), 1, 1, 4.0),
        (2, BASE_TIME, BASE_TIME, 1, 1, 4.0),
    ]
    unmerged_sessions = [
        (1, BASE_TIME, BASE_TIME, 1, 1, 2.0),
        (1, _make_event_time(60), _make_event_time(60), 1, 1, 4.0),
    ]
    assert (
        run_sessionization([*spaced_submissions, _make_submission(4, 2, 7, 0)])
        == unmerged_sessions + unchanged_sessions
    )
    assert run_sessionization([_make_submission(5, 1, 8, 30, "3")]) == [
        (1, BASE_TIME, _make_event_time(60), 3, 2, 3.0),
        *unchanged_sessions,
    ]


def test_long_running_session_does_not_increase_rows_read_per_batch(
    spark, store, posts
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rows_read = []
    tables_before = set(checkpoint_dir.glob("*/*"))
    for batch in range(6):
        minutes = range(batch * 4_000, (batch + 1) * 4_000, 20)
        rows = [
            _make_submission(minute, user, minute % 100, minute)
            for minute in minutes
            for user in (0, minute + 1)
        ]
        stream = posts.receive(rows)
        rows_read.append(
            measure_rows_read(
                spark, lambda: track_sessions(stream, store).awaitTermination()
            )
        )

    assert rows_read[5] < 1.05 * rows_read[2]
    assert set(checkpoint_dir.glob("*/*")) == tables_before
    sessions = collect_sorted_rows(get_current_sessions(store.snapshot()))
    assert len(sessions) == 1_201 and sessions[0] == (
        0,
        BASE_TIME,
        _make_event_time(23_980),
        1_200,
        5,
        4.0,
    )


def test_trending_uses_rocksdb_state_store(store, posts):
    query = track_trending(posts.receive([_make_submission(1, 1, 7, 0)]), store)
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert state_operators and all(
        "rocksdbSstFileSize" in op.customMetrics for op in state_operators
    )


def test_late_request_updates_attribution(store, posts, calls):
    def run_attribution(new_submissions, new_requests):
        track_attributions(
            posts.receive(new_submissions), calls.receive(new_requests), store
        ).awaitTermination()
        return collect_sorted_rows(
            store.read("credits").select("seq", "request_id", "delay_ms")
        )

    submissions = [
        _make_submission(1, 1, 7, 0),
        _make_submission(2, 1, 7, 30),
        _make_submission(3, 1, 7, 30, micros=1),
        _make_submission(4, 2, 7, 5),
    ]
    assert run_attribution(submissions, [_make_request(10, 1, 0)]) == [
        (2, 10, 1_800_000)
    ]
    late_requests = [
        _make_request(11, 1, 29),
        _make_request(12, 1, 29),
        _make_request(10, 1, 0),
    ]
    assert run_attribution([], late_requests) == [(2, 12, 60_000), (3, 12, 60_000)]
    assert run_attribution([_make_submission(5, 1, 7, 1)], [])[-1] == (5, 10, 60_000)


def test_single_run_processes_backlog_in_multiple_batches(store, posts):
    for minute in range(3):
        posts.receive([_make_submission(minute, 1, minute, minute)])
    track_sessions(posts.stream(files_per_batch=1), store).awaitTermination()
    assert store.snapshot().version == 3
    assert collect_sorted_rows(get_current_sessions(store.snapshot())) == [
        (1, BASE_TIME, _make_event_time(2), 3, 3, 4.0)
    ]
