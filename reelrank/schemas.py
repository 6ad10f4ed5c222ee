"""Declared schemas of the input tables. Nothing in the library infers a schema from data."""

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIES = "movie_id bigint, title string, genres string"
LINKS = "movie_id bigint, imdb_id bigint, tmdb_id bigint"

USER_FACTORS = "user_id bigint, features array<float>"
MOVIE_FACTORS = "movie_id bigint, features array<float>"

LINES = "file_name string, raw_line string"

SUBMISSIONS = (
    "seq bigint, user_id string, movie_id string, rating string, submitted_at timestamp"
)
REQUESTS = "request_id bigint, user_id string, requested_at timestamp"

RATING_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = [*RATING_KEY, "rating", "rated_at"]
