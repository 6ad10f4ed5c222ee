"""DuckDB reference queries for :mod:`reelrank.plans.loading`."""

from reelrank.plans.shared_sql import (
    DELIVERED_LINKS_CTE,
    DELIVERED_MOVIES_CTE,
    DELIVERED_RATINGS_CTE,
)

RATING_KEY_VIOLATIONS = f"""
WITH {DELIVERED_RATINGS_CTE}
SELECT user_id, movie_id, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
       count(DISTINCT (rating, rated_at)) AS n_versions, min(rating) AS min_rating,
       max(rating) AS max_rating
FROM delivered_ratings WHERE status = 'complete'
GROUP BY user_id, movie_id HAVING count(*) > 1
"""

DELIVERY_FAULTS = f"""
WITH {DELIVERED_RATINGS_CTE}, {DELIVERED_MOVIES_CTE}, {DELIVERED_LINKS_CTE}
SELECT table_name, file_name, verdict AS fault, count(*) AS n_lines, min(raw_line) AS example
FROM (SELECT 'ratings' AS table_name, * FROM delivered_ratings
      UNION ALL BY NAME SELECT 'movies' AS table_name, * FROM delivered_movies
      UNION ALL BY NAME SELECT 'links' AS table_name, * FROM delivered_links)
WHERE status IN ('invalid', 'incomplete') GROUP BY table_name, file_name, fault
"""

UPSERT_RATING_FILES = f"""
WITH {DELIVERED_RATINGS_CTE},
latest AS (
    SELECT * FROM delivered_ratings WHERE status = 'complete'
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1),
merged AS (
    SELECT user_id, movie_id, s.rating AS old_rating, s.rated_at AS old_time,
           d.rating AS new_rating, d.rated_at AS new_time, CASE
               WHEN s.user_id IS NULL THEN 'inserted'
               WHEN d.user_id IS NULL THEN 'kept'
               WHEN s.rated_at IS NULL OR s.rated_at < d.rated_at THEN 'updated'
               ELSE 'kept' END AS action
    FROM ratings s FULL JOIN latest d USING (user_id, movie_id))
SELECT user_id, movie_id, if(action = 'kept', old_rating, new_rating) AS rating,
       if(action = 'kept', old_time, new_time) AS rated_at, action
FROM merged
"""

CATALOG_REFRESH_CHANGES = f"""
WITH {DELIVERED_MOVIES_CTE},
stored AS (SELECT movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL),
fresh AS (SELECT movie_id, title, genres FROM delivered_movies WHERE status = 'complete'),
differing AS ((FROM stored EXCEPT FROM fresh) UNION (FROM fresh EXCEPT FROM stored))
SELECT DISTINCT movie_id, CASE
           WHEN movie_id NOT IN (SELECT movie_id FROM stored) THEN 'added'
           WHEN movie_id NOT IN (SELECT movie_id FROM fresh) THEN 'removed'
           ELSE 'changed' END AS change,
       (SELECT min(title) FROM stored s WHERE s.movie_id = d.movie_id) AS old_title,
       (SELECT min(title) FROM fresh f WHERE f.movie_id = d.movie_id) AS new_title,
       (SELECT count(*) FROM ratings r WHERE r.movie_id = d.movie_id) AS n_ratings
FROM differing d
"""

CATALOG_GAPS = """
SELECT * FROM (
    SELECT movie_id,
           (SELECT count(DISTINCT title) FROM movies m WHERE m.movie_id = i.movie_id) AS n_titles,
           (SELECT count(DISTINCT imdb_id) FROM links l WHERE l.movie_id = i.movie_id)
               AS n_imdb_ids,
           (SELECT count(*) FROM ratings r WHERE r.movie_id = i.movie_id) AS n_ratings,
           movie_id IN (SELECT movie_id FROM movie_factors) AS in_model
    FROM (SELECT movie_id FROM ratings UNION SELECT movie_id FROM movie_factors) i)
WHERE n_titles <> 1 OR n_imdb_ids <> 1
"""

DATABASE_RATINGS_SNAPSHOT = (
    "SELECT user_id, movie_id, rating FROM ratings WHERE isfinite(rating)"
)
