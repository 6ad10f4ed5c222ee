"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.serving`."""

from reelrank.plans.shared_sql import (
    VALID_REQUESTS_CTE,
    SCORE_MATRIX_CTE,
    MOVIE_DETAILS_CTE,
    FINITE_RATINGS_CTE,
    GENRES_CTE,
    LIST_RANK,
    RECOMMENDATIONS_CTE,
    TITLES_CTE,
    cosine,
    rank,
)

RECOMMEND_ALL_USERS = f"WITH {RECOMMENDATIONS_CTE} SELECT * FROM lists"

RECOMMEND_FOR_REQUESTS = f"""
WITH {RECOMMENDATIONS_CTE}, {VALID_REQUESTS_CTE}, {MOVIE_DETAILS_CTE}
SELECT user_id, rank, movie_id, imdb_id, score, title
FROM lists SEMI JOIN asked USING (user_id)
     LEFT JOIN titles USING (movie_id) LEFT JOIN imdb_ids USING (movie_id)
"""

RECOMMEND_UNSEEN = f"""
WITH {SCORE_MATRIX_CTE}
SELECT user_id, {LIST_RANK}, movie_id, score
FROM cells ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
"""

RECOMMEND_WITH_FALLBACK = f"""
WITH {RECOMMENDATIONS_CTE}, {VALID_REQUESTS_CTE}, {FINITE_RATINGS_CTE},
chart AS (
    SELECT (row_number() OVER (ORDER BY count(*) DESC, movie_id))::INT AS rank, movie_id,
           avg(rating) AS score
    FROM finite GROUP BY movie_id QUALIFY rank <= 10),
newcomers AS (SELECT DISTINCT user_id FROM asked ANTI JOIN user_factors USING (user_id))
SELECT *, 'model' AS source FROM lists SEMI JOIN asked USING (user_id)
UNION ALL
SELECT *, 'popular' FROM newcomers, chart
"""

RECOMMEND_IN_FAVORITE_GENRE = f"""
WITH {SCORE_MATRIX_CTE}, {FINITE_RATINGS_CTE}, {GENRES_CTE},
favorites AS (
    SELECT user_id, genre FROM finite JOIN genres USING (movie_id) WHERE rating >= 4
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1)
SELECT user_id, {LIST_RANK}, genre, movie_id, score
FROM favorites JOIN genres USING (genre) JOIN cells USING (user_id, movie_id)
QUALIFY rank <= 10
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {RECOMMENDATIONS_CTE}, {FINITE_RATINGS_CTE},
reasons AS (
    SELECT l.user_id, l.rank, f.movie_id AS because_id, f.rating AS because_rating,
           {cosine("a", "b")} AS similarity
    FROM lists l JOIN finite f ON f.user_id = l.user_id AND f.movie_id <> l.movie_id
         JOIN movie_factors a ON a.movie_id = l.movie_id
         JOIN movie_factors b ON b.movie_id = f.movie_id
    WHERE f.rating >= 4 AND similarity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.user_id, l.rank ORDER BY round(similarity, 9) DESC, because_id) = 1)
SELECT user_id, rank, movie_id, because_id, because_rating, similarity
FROM lists LEFT JOIN reasons USING (user_id, rank)
"""

MOVIE_AUDIENCES = f"""
WITH {SCORE_MATRIX_CTE}
SELECT movie_id, {rank("movie_id", "score DESC, user_id")}, user_id, score
FROM cells ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
"""

SIMILAR_MOVIES = f"""
WITH {TITLES_CTE},
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, {cosine("a", "b")} AS similarity
    FROM movie_factors a, movie_factors b WHERE a.movie_id <> b.movie_id),
closest AS (
    SELECT movie_id, {rank("movie_id", "round(similarity, 9) DESC, similar_id")}, similar_id,
           similarity
    FROM pairs WHERE similarity IS NOT NULL QUALIFY rank <= 10)
SELECT closest.*, title AS similar_title
FROM closest LEFT JOIN titles ON titles.movie_id = similar_id
"""

_CO_LIKED_CTE = f"""{FINITE_RATINGS_CTE},
likes AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n_fans
    FROM finite WHERE rating >= 4),
shared AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_both,
           count(*) / sqrt(a.n_fans * b.n_fans) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_fans, b.n_fans HAVING count(*) >= 2),
co_liked AS (
    SELECT movie_id, {rank("movie_id", "round(similarity, 9) DESC, other_id")}, other_id, n_both,
           similarity
    FROM shared QUALIFY rank <= 10)"""

CO_LIKED_MOVIES = f"WITH {_CO_LIKED_CTE} SELECT * FROM co_liked"

RECOMMEND_FROM_CO_LIKES = f"""
WITH {_CO_LIKED_CTE},
votes AS (
    SELECT user_id, other_id AS movie_id, sum(similarity) AS score
    FROM likes JOIN co_liked USING (movie_id) GROUP BY user_id, other_id)
SELECT user_id, {rank("user_id", "round(score, 9) DESC, movie_id")}, movie_id, score
FROM votes ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10
"""
