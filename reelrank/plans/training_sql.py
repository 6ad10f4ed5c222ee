"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.training` that SQL can express."""

from reelrank.plans.shared_sql import FINITE_RATINGS_CTE

_ITERATIONS_CTE = ",".join(
    f"""
movies_{iteration} AS (
    SELECT movie_id, count(*) AS n_ratings, sum(excess - bias) / (1.1 * count(*)) AS bias
    FROM centered JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id),
users_{iteration} AS (
    SELECT user_id, count(*) AS n_ratings, sum(excess - bias) / (1.1 * count(*)) AS bias
    FROM centered JOIN movies_{iteration} USING (movie_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

BIAS_BASELINE = f"""
WITH {FINITE_RATINGS_CTE},
overall AS (SELECT avg(rating) AS overall_mean FROM finite),
centered AS (SELECT user_id, movie_id, rating - overall_mean AS excess FROM finite, overall),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM centered),
{_ITERATIONS_CTE}
SELECT 'user' AS side, user_id AS id, n_ratings, bias, overall_mean FROM users_10, overall
UNION ALL
SELECT 'movie', movie_id, n_ratings, bias, overall_mean FROM movies_10, overall
"""
