"""Small input tables covering edge cases. All ids, titles and malformed strings are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INT = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.list_(pa.float32())
_LINE_COLUMNS = {"line_id": INT, "file_name": TEXT, "raw_line": TEXT}
COLUMNS = {
    "ratings": {
        "user_id": INT,
        "movie_id": INT,
        "rating": pa.float64(),
        "rated_at": INT,
    },
    "movies": {"movie_id": INT, "title": TEXT, "genres": TEXT},
    "links": {"movie_id": INT, "imdb_id": INT, "tmdb_id": INT},
    "user_factors": {"user_id": INT, "features": _VECTOR_TYPE},
    "movie_factors": {"movie_id": INT, "features": _VECTOR_TYPE},
    "rating_lines": _LINE_COLUMNS,
    "movie_lines": _LINE_COLUMNS,
    "link_lines": _LINE_COLUMNS,
    "submissions": {
        "seq": INT,
        "user_id": TEXT,
        "movie_id": TEXT,
        "rating": TEXT,
        "submitted_at": TIME,
    },
    "requests": {"request_id": INT, "user_id": TEXT, "requested_at": TIME},
}

USER_IDS = [*range(-2, 55), 2**31 - 1, -(2**31), 2**40, 2**63 - 1, -(2**63)]
MOVIE_IDS = [*range(-1, 70), 2**31 - 1, 2**33, 2**63 - 1]
HOT_USER, HOT_MOVIE = 7, 3

_NAN, _INF = float("nan"), float("inf")
_RATING_VALUES = [0.5, 1.0, 2.5, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0] * 4 + [
    -1.0,
    0.0,
    3.3,
    10.0,
]
_BAD_INTEGERS = [
    None,
    "",
    "  ",
    "abc",
    "7.0",
    "7e1",
    "1_000",
    "0x10",
    "٧",
    "7\t",
    "+",
    "- 7",
]
_BAD_INTEGERS += ["2147483648", "-2147483649", "9" * 400, " 7"]
_BAD_NUMBERS = [
    None,
    "",
    " ",
    "4,5",
    "4.5f",
    "4d",
    ".",
    "nan",
    "inf",
    "Infinity",
    "1e999",
    "e5",
]
_BAD_NUMBERS += ["0x1p2", "1e", "9" * 400]
_VALID_NUMBERS = [
    "4",
    "4.",
    ".5",
    "35E-1",
    "+2.5",
    " 5.0 ",
    "-1",
    "0",
    "7.5",
    "1e-999",
    "3.3",
    "004.5",
]
_TITLES = [
    "Harbor, The (1990)",
    'Say "Hi", Bo',
    "Été",
    " padded ",
    "back\\",
    "Na",
    "NA",
    "～",
]
_TITLES += ["\U0001f3ac", "#1", '"', "long, " * 700, "a\tb", "a\rb", "Zebra", "apple"]
_GENRES = [
    "Drama",
    "Drama|Comedy",
    "drama",
    " Drama",
    "Comedy||Comedy",
    "",
    "Noir|Été",
    "|",
]
_FILE_NAMES = [
    "b.csv",
    "a b+c%20.csv",
    "B.csv",
    "été=1:[x].csv",
    "\U0001f3ac.csv",
    "_late.csv",
]
_HALF_HOUR = timedelta(minutes=30)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all ten input tables as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema."""
    columns = COLUMNS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with extreme ids, hot keys, ties, nulls, duplicates and boundary times."""
    rng = random.Random(seed)
    return {
        "ratings": _generate_ratings(rng),
        "movies": _generate_catalog(rng, [*_TITLES, None], [*_GENRES, None]),
        "links": _generate_catalog(rng, [101, 102, 2**40, None], [11, None]),
        "user_factors": _generate_vectors(rng, USER_IDS, HOT_USER),
        "movie_factors": _generate_vectors(rng, MOVIE_IDS, HOT_MOVIE),
        "rating_lines": _generate_rating_lines(rng),
        "movie_lines": _generate_movie_lines(rng),
        "link_lines": _generate_link_lines(rng),
        "submissions": _generate_submissions(rng),
        "requests": _generate_requests(rng),
    }


def _generate_ratings(rng: random.Random) -> list[tuple]:
    pairs = {(rng.choice(USER_IDS), rng.choice(MOVIE_IDS)) for _ in range(450)}
    pairs |= {(user, HOT_MOVIE) for user in USER_IDS} | {
        (HOT_USER, movie) for movie in MOVIE_IDS
    }
    pairs |= {(900, 900), (901, 900), (901, 901), (950, 950)}
    new_year, midnight = 1_704_067_200, 1_600_041_600

    def generate_rated_at() -> int | None:
        near_midnight = midnight + rng.choice([-3600, -3599, -1800, -1, 0, 1799, 1800])
        random_ts = rng.randrange(1_550_000_000, 1_730_000_000)
        return rng.choice(
            [None, 0, -5, new_year, new_year - 1, near_midnight, random_ts, random_ts]
        )

    rating_values = [*_RATING_VALUES, None, _NAN, _INF, -_INF]
    return [
        (user, movie, rng.choice(rating_values), generate_rated_at())
        for user, movie in sorted(pairs)
    ]


def _generate_catalog(rng: random.Random, *column_values: list) -> list[tuple]:
    rows = [
        (rng.choice([*MOVIE_IDS, None]), *map(rng.choice, column_values))
        for _ in range(110)
    ]
    return rows + rows[:10]


def _generate_vectors(rng: random.Random, ids: list[int], hot_id: int) -> list[tuple]:
    def generate_vector() -> list[float]:
        return [rng.gauss(0.5, 0.8) for _ in range(5)]

    shared_vector = generate_vector()
    edge_cases = [
        [0.0] * 5,
        shared_vector,
        shared_vector,
        shared_vector,
        [2 * value for value in shared_vector],
    ]
    sampled_ids = [key for key in ids if key == hot_id or rng.random() < 0.85]
    return [
        (key, rng.choice(edge_cases) if rng.random() < 0.4 else generate_vector())
        for key in sampled_ids
    ]


def _generate_raw_id(rng: random.Random, ids: list[int], hot_id: int) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_BAD_INTEGERS)
    value = hot_id if rng.random() < 0.25 else rng.choice([*ids, 777, 778])
    return rng.choice(["{}", "{}", "{:+}", " {}  ", "{:030}"]).format(value)


def _random_rating_string(rng: random.Random) -> str | None:
    return rng.choice(_BAD_NUMBERS if rng.random() < 0.1 else _VALID_NUMBERS)


def _random_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.04:
        return None
    start = datetime(rng.choice([2024, 2024, 1969]), 12, 31, 18, tzinfo=timezone.utc)
    jitter_us = rng.choice([0, 0, 1, -1, rng.randrange(1_800_000_000)])
    return start + rng.randrange(24) * _HALF_HOUR + timedelta(microseconds=jitter_us)


def _generate_submissions(rng: random.Random) -> list[tuple]:
    return [
        (
            seq,
            _generate_raw_id(rng, USER_IDS[::3], HOT_USER + 1),
            _generate_raw_id(rng, MOVIE_IDS, HOT_MOVIE),
            _random_rating_string(rng),
            _random_timestamp(rng),
        )
        for seq in rng.sample(range(2**60, 2**60 + 5_000), 600)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            _generate_raw_id(rng, USER_IDS[::3], HOT_USER + 1),
            _random_timestamp(rng),
        )
        for request_id in rng.sample(range(-100, 5_000), 300)
    ]
    return rows + rows[:20] + rows[:1] * 30


def _generate_csv_line(
    rng: random.Random, fields: list[str | None], may_break: bool = True
) -> str | None:
    def format_field(field: str) -> str:
        needs_quotes = "," in field or field.startswith('"') or rng.random() < 0.15
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    if rng.random() < 0.08:
        fields[rng.randrange(len(fields))] = rng.choice(
            ["", "NA", "#N/A N/A", "null", "-nan"]
        )
    line = ",".join(format_field(field or "") for field in fields)
    bad_lines = [None, "", line.split(",")[0], " "]
    if may_break:
        bad_lines += [
            f"{line},",
            f"{line},9",
            f'"{line}',
            f'"1"x,{line}',
            f' "1",{line}',
            '"1" ,NA',
        ]
    return rng.choice(bad_lines) if rng.random() < 0.12 else line


def _add_duplicates_and_line_numbers(
    lines: list[tuple[str, str | None]],
) -> list[tuple]:
    return [(line_id, *line) for line_id, line in enumerate(lines + lines[-15:])]


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    lines = [
        (name, "userId,movieId,rating,timestamp")
        for name in [*_FILE_NAMES, "header-only.csv"]
    ]
    for _ in range(400):
        user = _generate_raw_id(rng, USER_IDS, HOT_USER)
        movie = _generate_raw_id(rng, MOVIE_IDS, HOT_MOVIE)
        timestamp = rng.choice(
            ["0", "-7", " 5", "1704067200", "1704067200", "1730000001", "2147483648"]
        )
        lines.append(
            (
                rng.choice(_FILE_NAMES),
                _generate_csv_line(
                    rng, [user, movie, _random_rating_string(rng), timestamp]
                ),
            )
        )
    for name in _FILE_NAMES:
        lines += [
            (name, f"777,778,{rng.choice(_VALID_NUMBERS)},{timestamp}")
            for timestamp in (5, 5, 4, 6)
        ]
    return _add_duplicates_and_line_numbers(lines)


def _generate_movie_lines(rng: random.Random) -> list[tuple]:
    records = (
        [
            _generate_raw_id(rng, MOVIE_IDS, HOT_MOVIE),
            rng.choice(_TITLES),
            rng.choice(_GENRES),
        ]
        for _ in range(150)
    )
    lines = [
        "movieId,title,genres",
        *(_generate_csv_line(rng, fields) for fields in records),
    ]
    return _add_duplicates_and_line_numbers([("movies.csv", line) for line in lines])


def _generate_link_lines(rng: random.Random) -> list[tuple]:
    records = (
        [str(rng.randrange(70)), f"{rng.randrange(999):07}", " 11"] for _ in range(80)
    )
    lines = [
        "movieId,imdbId,tmdbId",
        *(_generate_csv_line(rng, row, may_break=False) for row in records),
    ]
    return _add_duplicates_and_line_numbers([("links.csv", line) for line in lines])
