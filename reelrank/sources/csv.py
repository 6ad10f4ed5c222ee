"""Read CSV files line by line and validate them against a declared header and schema.

Spark's CSV reader silently repairs malformed quoting and cannot distinguish missing fields from
type errors. Ingestion must distinguish them and preserve the raw text, so files are read as lines
and split into fields with column expressions. Multiline records are not supported.

A file's first non-empty line is its header, which may list the columns in any order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import permutations
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)

from reelrank.functions.text import evaluate_once, parse_integer, parse_number
from reelrank.operators.joins import lookup_join
from reelrank.sources.files import Folder, find_files_recursive, escape_glob
from reelrank.sources.scratch import materialize, new_scratch_path

SKIPPED = "skipped"
INVALID = "invalid"
INCOMPLETE = "incomplete"
COMPLETE = "complete"
BAD_HEADER = "bad_header"

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and non-recursive, regardless of line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_PARSERS = {
    "bigint": parse_integer,
    "double": parse_number,
    "string": lambda text: text,
}
_PARTS_FOLDER_PREFIX = "file_name="
# Spark skips names with a leading underscore, such as _SUCCESS, which also hides these CSV files.
_HIDDEN_CSV_GLOB = "_*.[cC][sS][vV]*"
_MAX_REPORTED_FILES = 20


@dataclass(frozen=True, eq=False)
class CsvLayout:
    """A CSV file specification: target table, header line, field types and key columns."""

    table: str
    header: str
    fields: dict[str, str]
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The target table's schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )


RATINGS_CSV = CsvLayout(
    "ratings",
    "userId,movieId,rating,timestamp",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
    },
    key=("user_id", "movie_id"),
)
MOVIES_CSV = CsvLayout(
    "movies",
    "movieId,title,genres",
    {"movie_id": "bigint", "title": "string", "genres": "string"},
)
LINKS_CSV = CsvLayout(
    "links",
    "movieId,imdbId,tmdbId",
    {"movie_id": "bigint", "imdb_id": "bigint", "tmdb_id": "bigint"},
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a file, folder or glob as ``file_name``, ``raw_line`` and ``origin``.

    A large file may arrive as part files, each with a header, in a folder named
    ``file_name=<name>``. A file named ``_*.csv`` is read from a copy in the scratch folder.
    """
    paths = [path]
    for hidden_path in find_files_recursive(spark, path, _HIDDEN_CSV_GLOB):
        name = hidden_path.rpartition("/")[2]
        if "=" not in name:
            folder = Folder(
                spark,
                f"{new_scratch_path(spark, 'csv')}/{_PARTS_FOLDER_PREFIX}{quote(name)}",
            )
            paths.append(escape_glob(folder.copy_in(hidden_path, f"copy{name}")))
    return _with_file_metadata(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    )


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in ``folder``, with the same schema as :func:`read_lines`.

    The streaming source skips files named ``_*.csv``, so raise an error if any exist at startup.
    """
    check_no_hidden_files(spark, folder)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def check_no_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise a ``ValueError`` listing any CSV files that the streaming source would skip."""
    matched_paths = find_files_recursive(spark, folder, _HIDDEN_CSV_GLOB)
    if hidden_paths := [
        path for path in matched_paths if "=" not in path.rpartition("/")[2]
    ]:
        raise ValueError(
            f"remove the leading underscore from the name of: {', '.join(hidden_paths)}"
        )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    line = col("value")
    parent_dir = col("part_of")
    parent_dir_expr = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    multipart_name = _unescape(substr(parent_dir, lit(len(_PARTS_FOLDER_PREFIX) + 1)))
    name = when(parent_dir.startswith(_PARTS_FOLDER_PREFIX), multipart_name).otherwise(
        col("file_name")
    )
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    origin = expr(
        "named_struct('file', xxhash64(_metadata.file_path), "
        "'is_at_start', _metadata.file_block_start = 0) AS origin"
    )
    return (
        text_df.select(
            line, origin, "_metadata.file_name", evaluate_once(part_of=parent_dir_expr)
        )
        .select(line, "origin", evaluate_once(name=name))
        .select(_unescape(col("name")), line_without_cr, "origin")
        .toDF("file_name", "raw_line", "origin")
    )


def _unescape(name: Column) -> Column:
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def parse_lines(
    lines_df: DataFrame, layout: CsvLayout, strict: bool = False
) -> DataFrame:
    """Parse each line into typed fields, a ``status`` and, for invalid lines, a ``reason``.

    The first matching rule determines the status:

    1. ``skipped``: null, empty, or the file's header;
    2. ``invalid``: ``bad_header`` for all lines of a file whose header has an unknown, duplicate
       or missing column, otherwise ``broken_quoting`` or ``too_many_fields``;
    3. ``incomplete``: too few fields, or a field that is empty or a missing-value marker;
    4. ``invalid``: ``bad_<field>``, for the first field that fails to parse as its declared type;
    5. ``complete``.

    Fields are mapped to columns by their file's header. Lines without an ``origin`` use the default
    column order. If ``strict``, an invalid header raises a ``ValueError`` naming the file.
    """
    parsed_df = _with_column_order(lines_df, layout, strict).select(
        "file_name", "raw_line", "order"
    )
    for step in _build_parsing_steps(layout):
        parsed_df = parsed_df.select("*", step)
    return parsed_df.select("file_name", "raw_line", *layout.fields, "status", "reason")


def filter_complete_lines(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`parse_lines` to complete rows with valid types."""
    return parsed_df.filter(col("status") == COMPLETE).drop("status", "reason")


def _with_column_order(
    lines_df: DataFrame, layout: CsvLayout, strict: bool
) -> DataFrame:
    """Add ``order``, each line's column permutation index: 0 for the default, null if unknown."""
    default_order_df = lines_df.withColumn("order", lit(0))
    if "origin" not in lines_df.columns:
        return default_order_df
    # Assign IDs to the rows of each file's first block before any shuffle, to capture read order.
    file_orders_df = (
        lines_df.filter("origin.is_at_start AND raw_line != ''")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("origin.file", "file_name")
        .agg(min_by(_detect_column_order(layout), "place").alias("order"))
    )
    non_default_df = file_orders_df.filter("order IS DISTINCT FROM 0").orderBy(
        "order", "file_name"
    )
    if not (non_default_rows := non_default_df.take(_MAX_REPORTED_FILES)):
        return default_order_df
    if strict and (
        invalid_files := [
            row.file_name for row in non_default_rows if row.order is None
        ]
    ):
        raise ValueError(
            f"the header must list {layout.header} in: {', '.join(invalid_files)}"
        )
    file_orders_df = materialize(file_orders_df.drop("file_name"))
    return lookup_join(
        lines_df.select("*", "origin.file"), file_orders_df, "file", "left"
    )


def _list_column_orders(layout: CsvLayout) -> list[tuple[str, ...]]:
    return list(permutations(layout.header.split(",")))


@cache
def _detect_column_order(layout: CsvLayout) -> Column:
    """Return the permutation index of a fully quoted or unquoted header line, otherwise null."""
    column_orders = _list_column_orders(layout)
    unquoted_headers = [",".join(names) for names in column_orders]
    quoted_headers = [
        ",".join(f'"{name}"' for name in names) for names in column_orders
    ]
    line = col("raw_line")
    position = array_position(
        split(lit(" ".join(unquoted_headers + quoted_headers)), " "), line
    ).cast("int")
    return when(
        line.contains(column_orders[0][0]) & (position > 0),
        (position - 1) % len(column_orders),
    )


@cache
def _build_parsing_steps(layout: CsvLayout) -> list[Column]:
    """Build the parsing expressions to apply in sequence, since each depends on earlier ones."""
    line, fields = col("raw_line"), col("fields")
    text_aliases = {name: f"{name}_text" for name in layout.fields}
    column_orders = _list_column_orders(layout)
    order_index = col("order")
    positions = (
        get(
            expr(
                f"array({', '.join(str(names.index(name)) for names in column_orders)})"
            ),
            order_index,
        )
        for name in column_orders[0]
    )
    text_columns = {
        alias: _unquote(get(fields, position))
        for alias, position in zip(text_aliases.values(), positions)
    }
    typed_columns = {
        name: _PARSERS[data_type](col(text_aliases[name]))
        for name, data_type in layout.fields.items()
    }

    is_empty = line.isNull() | (line == "")
    is_header = coalesce(_detect_column_order(layout) == order_index, lit(False))
    is_skipped = col("is_skipped")
    format_error = (
        when(order_index.isNull(), BAD_HEADER)
        .when(fields.isNull(), "broken_quoting")
        .when(size(fields) > len(text_aliases), "too_many_fields")
    )
    has_all_values = expr(
        " AND ".join(f"{alias} NOT IN {MISSING_MARKERS}" for alias in text_columns)
    )
    type_error = coalesce(
        *(when(isnull(name), f"bad_{name}") for name in typed_columns)
    )
    reason = when(
        ~is_skipped, coalesce(format_error, when(col("is_filled"), type_error))
    )
    status = (
        when(is_skipped, SKIPPED)
        .when(isnotnull("reason"), INVALID)
        .when(col("is_filled"), COMPLETE)
        .otherwise(INCOMPLETE)
    )
    return [
        evaluate_once(fields=_split_fields(line), is_skipped=is_empty | is_header),
        evaluate_once(**text_columns),
        evaluate_once(**typed_columns, is_filled=has_all_values),
        evaluate_once(reason=reason),
        evaluate_once(status=status),
    ]


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
