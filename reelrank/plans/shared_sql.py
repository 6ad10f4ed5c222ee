"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The reference queries favor clear correctness over performance and never run on Spark.
"""

from reelrank.sources.csv import (
    LINKS_CSV,
    MISSING_MARKERS,
    MOVIES_CSV,
    RATINGS_CSV,
    CsvLayout,
)

INTEGER_PATTERN = "'[+-]?[0-9]+'"
NUMBER_PATTERN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def integer(text: str) -> str:
    """Build SQL that parses ``text`` as a signed 32-bit integer, or null if invalid."""
    trimmed = f"trim({text}, ' ')"
    return f"if(regexp_full_match({trimmed}, {INTEGER_PATTERN}), try_cast({trimmed} AS INT), NULL)::BIGINT"


def number(text: str) -> str:
    """Build SQL that parses ``text`` as a finite double, or null if invalid."""
    trimmed = f"trim({text}, ' ')"
    value = f"try_cast({trimmed} AS DOUBLE)"
    return f"if(regexp_full_match({trimmed}, {NUMBER_PATTERN}) AND isfinite({value}), {value}, NULL)"


def dot(left: str, right: str) -> str:
    """Build SQL for the double-precision dot product of two tables' ``features``."""
    return f"list_dot_product({left}.features::DOUBLE[], {right}.features::DOUBLE[])"


def cosine(left: str, right: str) -> str:
    """Build SQL for the cosine similarity of two tables' ``features``; null for a zero vector."""
    return (
        f"{dot(left, right)} / nullif(sqrt({dot(left, left)} * {dot(right, right)}), 0)"
    )


def rank(partition_by: str, order_by: str) -> str:
    """Build SQL for a ``rank`` column holding the 1-based row number within each partition."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank"


def build_parsed_lines_cte(name: str, table: str, layout: CsvLayout) -> str:
    """Build the CTE ``name``, which parses each line of ``table`` into typed fields and a status."""
    field_pattern = '("(?:[^"]|"")*"|[^",][^,]*|)'
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    parsers = {"bigint": integer, "double": number, "string": str}
    typed_columns = ", ".join(
        f"{parsers[data_type](f'fields[{position}]')} AS {column}"
        for position, (column, data_type) in enumerate(layout.fields.items(), 1)
    )
    type_error_cases = " ".join(
        f"WHEN {column} IS NULL THEN 'bad_{column}'" for column in layout.fields
    )
    return f"""
{name}_fields AS (
    SELECT file_name, raw_line, list_transform(
        regexp_extract_all(raw_line || ',', '{field_pattern},', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM {table}),
{name} AS (
    SELECT file_name, raw_line, {typed_columns}, CASE
        WHEN coalesce(raw_line, '') IN ('', '{layout.header}') THEN 'skipped'
        WHEN NOT regexp_full_match(raw_line, '{field_pattern}(,{field_pattern})*') THEN 'broken_quoting'
        WHEN len(fields) > {len(layout.fields)} THEN 'too_many_fields'
        WHEN len(fields) < {len(layout.fields)} THEN 'incomplete'
        WHEN list_has_any(fields, [{markers}]) THEN 'incomplete'
        {type_error_cases}
        ELSE 'complete' END AS verdict,
        if(verdict IN ('skipped', 'incomplete', 'complete'), verdict, 'invalid') AS status
    FROM {name}_fields)"""


DELIVERED_RATINGS_CTE = build_parsed_lines_cte(
    "delivered_ratings", "rating_lines", RATINGS_CSV
)
DELIVERED_MOVIES_CTE = build_parsed_lines_cte(
    "delivered_movies", "movie_lines", MOVIES_CSV
)
DELIVERED_LINKS_CTE = build_parsed_lines_cte("delivered_links", "link_lines", LINKS_CSV)

FINITE_RATINGS_CTE = """
finite AS (
    SELECT *, md5('42:' || user_id || ':' || movie_id) >= 'cccd' AS is_test
    FROM ratings WHERE isfinite(rating))"""

SCORED_RATINGS_CTE = f"""{FINITE_RATINGS_CTE},
scored AS (
    SELECT finite.*, {dot("u", "m")} AS score, {dot("u", "u")} AS user_square,
           {dot("m", "m")} AS movie_square
    FROM finite LEFT JOIN user_factors u USING (user_id)
                LEFT JOIN movie_factors m USING (movie_id))"""

TITLES_CTE = (
    "titles AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id)"
)

MOVIE_DETAILS_CTE = f"""{TITLES_CTE},
imdb_ids AS (SELECT movie_id, min(imdb_id) AS imdb_id FROM links GROUP BY movie_id)"""

GENRES_CTE = """
genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '')"""

SCORE_MATRIX_CTE = f"""
cells AS (
    SELECT user_id, movie_id, {dot("u", "m")} AS score FROM user_factors u, movie_factors m)"""

LIST_RANK = rank("user_id", "score DESC, movie_id")

RECOMMENDATIONS_CTE = f"""{SCORE_MATRIX_CTE},
lists AS (SELECT user_id, {LIST_RANK}, movie_id, score FROM cells QUALIFY rank <= 10)"""

VALID_REQUESTS_CTE = f"""
asked AS (
    SELECT * FROM (
        SELECT DISTINCT request_id, {integer("user_id")} AS user_id,
               epoch_us(requested_at) AS asked_us
        FROM requests)
    WHERE user_id IS NOT NULL)"""

VALID_SUBMISSIONS_CTE = f"""
typed AS (
    SELECT seq, {integer("user_id")} AS user_id, {integer("movie_id")} AS movie_id,
           {number("rating")} AS rating, epoch_us(submitted_at) AS posted_us
    FROM submissions),
posts AS (
    SELECT * FROM typed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL)"""

ACCEPTED_SUBMISSIONS_CTE = f"""{VALID_SUBMISSIONS_CTE},
accepted AS (
    SELECT * FROM posts ANTI JOIN ratings USING (user_id, movie_id)
    QUALIFY seq = min(seq) OVER (PARTITION BY user_id, movie_id))"""

HALF_HOUR_US = 30 * 60 * 1_000_000
