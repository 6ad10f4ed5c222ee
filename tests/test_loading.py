"""Tests for CSV ingestion. All files and malformed lines are synthetic."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from reelrank import schemas
from reelrank.functions.text import parse_integer, parse_number
from reelrank.sources import csv
from tests.helpers import collect_sorted_rows

RATING_LINES = [
    "1,1,4.0,100",
    "1,2,2.5,101",
    "2,1,5.0,102",
    '"2", 3 ,1e0,103',
    "3,3,,106",
    "4,1,3.0",
]
MOVIE_LINES = [
    '1,"Harbor, The",Drama|Noir',
    '2,"Say ""Hi"", Bo",Comedy',
    "3,Été\\,Noir",
    "4,NA,Drama",
]
LINK_LINES = ["1,0000101,11", "2,0000102,", "3,0000103,13", "3,0000103,13"]
EXPECTED_RATINGS = [
    (1, 1, 4.0, 100),
    (1, 2, 2.5, 101),
    (2, 1, 5.0, 102),
    (2, 3, 1.0, 103),
]


@pytest.fixture
def write_csv(tmp_path):
    def write(name, layout, lines):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join([layout.header, *lines]), encoding="utf-8")
        return str(path)

    return write


def test_parses_numeric_string_formats(spark):
    cases = {
        **dict.fromkeys(["7", "+7", "007", "  7 ", "0" * 5_000 + "7"], (7, 7.0)),
        **dict.fromkeys(["7.", "7.0", "70E-1", ".7e+1"], (None, 7.0)),
        **dict.fromkeys(["", " ", "1_000", "0x10", "4.5f", "4,5", "."], (None, None)),
        **dict.fromkeys(["٧", "7\n", "\t7"], (None, None)),
        **dict.fromkeys(
            ["nan", "inf", "-Infinity", "1e999", "9" * 400, None], (None, None)
        ),
        "-2147483648": (-(2**31), -(2.0**31)),
        "2147483648": (None, 2.0**31),
    }
    text_col = col("text")
    parsed_df = spark.createDataFrame(
        [(case,) for case in cases], "text string"
    ).select(text_col, parse_integer(text_col), parse_number(text_col))
    assert {row[0]: row[1:] for row in parsed_df.collect()} == cases


def test_parse_lines_assigns_first_matching_status(spark):
    lines_by_outcome = {
        ("skipped", None): [None, "", "movieId,title,genres"],
        ("invalid", "broken_quoting"): ['1,"open,x', '1,"a"b,x', '1,"a" ,x', 'NA,"'],
        ("invalid", "too_many_fields"): ["1,a,b,", "1,NA,b,c", '1, "a,b",c'],
        ("incomplete", None): [" ", "1,a", "1,,b", '1,"",b', '1,"NA",b', "x,None,b"],
        ("invalid", "bad_movie_id"): ["x,a,b", " ,a,b", '"movieId",title,genres'],
        ("complete", None): ['1,a"b,c', "1,Na, ", "1, NA,b", '1,"""",b'],
    }
    lines_by_outcome["complete", None].append('1,"' + '"",' * 100_000 + '",b')
    cases = {
        line: outcome for outcome, lines in lines_by_outcome.items() for line in lines
    }
    lines_df = spark.createDataFrame([("f", line) for line in cases], schemas.LINES)
    parsed_df = csv.parse_lines(lines_df, csv.MOVIES_CSV).select(
        "raw_line", "status", "reason"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == cases


def test_read_lines_preserves_file_names_across_formats_and_layouts(spark, tmp_path):
    (tmp_path / "a b+c%.csv").write_bytes("﻿one\r\ntw\ro\r\n".encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"three\n"))
    (tmp_path / "file_name=large.csv").mkdir()
    (tmp_path / "file_name=large.csv" / "part-1").write_text("four")
    assert collect_sorted_rows(csv.read_lines(spark, str(tmp_path)).drop("origin")) == [
        ("a b+c%.csv", "one"),
        ("a b+c%.csv", "tw\ro"),
        ("large.csv", "four"),
        ("packed.csv.gz", "three"),
    ]


def test_underscore_prefixed_file_loads_in_batch_but_raises_in_streaming(
    spark, write_csv, tmp_path
):
    underscore_path = write_csv("in/_late 1%.csv", csv.LINKS_CSV, ["1,1,1"])
    write_csv("in/early.csv", csv.LINKS_CSV, ["2,2,2"])
    (tmp_path / "in/_SUCCESS").write_text("not a delivery")

    def read_file_names(path):
        return {row.file_name for row in csv.read_lines(spark, str(path)).collect()}

    assert (
        read_file_names(tmp_path / "in")
        == read_file_names(tmp_path / "in/*.csv")
        == {"_late 1%.csv", "early.csv"}
    )
    assert read_file_names(underscore_path) == {"_late 1%.csv"}
    with pytest.raises(ValueError, match="_late"):
        csv.read_lines_stream(spark, str(tmp_path / "in"))
