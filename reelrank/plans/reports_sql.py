"""DuckDB reference queries for :mod:`reelrank.plans.reports`, where expressible in SQL."""

from reelrank.plans.shared_sql import (
    MOVIE_DETAILS_CTE,
    FINITE_RATINGS_CTE,
    GENRES_CTE,
    TITLES_CTE,
    rank,
)

RATINGS_WITH_DETAILS = f"""
WITH {MOVIE_DETAILS_CTE}
SELECT user_id, movie_id, rating, imdb_id, title
FROM ratings LEFT JOIN titles USING (movie_id) LEFT JOIN imdb_ids USING (movie_id)
"""

RATING_MATRIX_EXTENTS = f"""
WITH {FINITE_RATINGS_CTE}
SELECT count(*) AS n_ratings,
       (SELECT count(*) FROM finite WHERE user_id < 1 OR movie_id < 1) AS n_off_grid,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       max(user_id) AS max_user_id, max(movie_id) AS max_movie_id,
       (max_user_id::HUGEINT * max_movie_id)::DECIMAL(38, 0) AS grid_cells,
       n_ratings / nullif(n_users * n_movies, 0) AS density
FROM finite WHERE user_id >= 1 AND movie_id >= 1
"""

MOVIE_RATING_STATS = f"""
WITH {FINITE_RATINGS_CTE}, {TITLES_CTE}
SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating,
       stddev_pop(rating) AS stddev_rating, median(rating) AS median_rating,
       min(rated_at) FILTER (rated_at > 0) AS first_rated_at,
       max(rated_at) FILTER (rated_at > 0) AS last_rated_at
FROM finite LEFT JOIN titles USING (movie_id) GROUP BY movie_id, title
"""

USER_RATING_PROFILES = f"""
WITH {FINITE_RATINGS_CTE},
marked AS (
    SELECT user_id, rating, count(*) OVER (PARTITION BY user_id, rating) AS n_alike,
           (sum(rating) OVER movie - rating) / nullif(count(*) OVER movie - 1, 0) AS others_mean,
           if(rated_at > 0, count(*) OVER next_hour, 0) AS in_hour
    FROM finite
    WINDOW movie AS (PARTITION BY movie_id),
           next_hour AS (
               PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING))
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) FILTER (rating < 0.5 OR rating > 5) AS n_off_scale,
       max(n_alike) / count(*) AS top_value_share, avg(rating - others_mean) AS mean_offset,
       max(in_hour) AS max_per_hour
FROM marked GROUP BY user_id
"""

TOP_MOVIES_BY_GENRE = f"""
WITH {FINITE_RATINGS_CTE}, {TITLES_CTE}, {GENRES_CTE},
damped AS (
    SELECT movie_id, count(*) AS n_ratings,
           (sum(rating) + 10 * (SELECT avg(rating) FROM finite)) / (count(*) + 10) AS damped_mean
    FROM finite GROUP BY movie_id)
SELECT genre, {rank("genre", "round(damped_mean, 9) DESC, movie_id")}, movie_id, title, n_ratings,
       damped_mean
FROM damped JOIN genres USING (movie_id) LEFT JOIN titles USING (movie_id)
QUALIFY rank <= 10
"""
