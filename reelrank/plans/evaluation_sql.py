"""DuckDB reference queries for :mod:`reelrank.plans.evaluation`, where expressible in SQL."""

from reelrank.plans.shared_sql import (
    SCORE_MATRIX_CTE,
    FINITE_RATINGS_CTE,
    GENRES_CTE,
    LIST_RANK,
    RECOMMENDATIONS_CTE,
    SCORED_RATINGS_CTE,
)

HOLDOUT_SPLIT = (
    f"WITH {FINITE_RATINGS_CTE} SELECT user_id, movie_id, rating, is_test FROM finite"
)

SCORE_HOLDOUT_PAIRS = f"""
WITH {SCORED_RATINGS_CTE}
SELECT user_id, movie_id, rating, score FROM scored WHERE is_test AND score IS NOT NULL
"""

_GRID_CTE = f"""{SCORED_RATINGS_CTE},
grid AS (SELECT * FROM scored WHERE user_id > 0 AND movie_id > 0),
rest AS (
    SELECT coalesce(max(user_id)::HUGEINT * max(movie_id), 0) - count(*) FILTER (is_test) AS n_rest
    FROM grid)"""

GRID_LABELS_SCORES = f"""
WITH {_GRID_CTE}
SELECT user_id, movie_id, 1 AS label, coalesce(score, 0) AS score, 1::DECIMAL(38, 0) AS weight
FROM grid WHERE is_test
UNION ALL
SELECT 0, 0, 0, 0, n_rest::DECIMAL(38, 0) FROM rest
"""

SAVED_MODEL_AUC = f"""
WITH {_GRID_CTE},
placed AS (
    SELECT rating >= 4 AS liked,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
    FROM grid WHERE is_test AND score IS NOT NULL),
classes AS (
    SELECT sum(place) FILTER (liked) AS places, count(*) FILTER (liked) AS p,
           count(*) FILTER (NOT liked) AS n
    FROM placed)
SELECT count(*) AS n_test, count(score) AS n_scored,
       avg((sign(coalesce(score, 0)) + 1) / 2) FILTER (n_rest > 0) AS grid_auc,
       avg(if(score > 0, 1, 0.5)::DOUBLE) FILTER (n_rest > 0) AS grid_auc_clamped,
       (SELECT (places - p * (p + 1) / 2) / nullif(p * n, 0) FROM classes) AS relevance_auc
FROM grid, rest WHERE is_test
"""

ROC_CURVE = f"""
WITH {SCORED_RATINGS_CTE},
steps AS (
    SELECT floor(100 * score)::BIGINT AS step, count(*) FILTER (rating >= 4) AS p,
           count(*) FILTER (rating < 4) AS n
    FROM scored WHERE is_test AND score IS NOT NULL GROUP BY step)
SELECT step, (sum(p) OVER downward)::BIGINT AS true_positives,
       (sum(n) OVER downward)::BIGINT AS false_positives,
       true_positives / nullif(sum(p) OVER (), 0) AS tpr,
       false_positives / nullif(sum(n) OVER (), 0) AS fpr,
       true_positives / (true_positives + false_positives) AS precision
FROM steps WINDOW downward AS (ORDER BY step DESC)
"""

SAVED_MODEL_LOSS = f"""
WITH {SCORED_RATINGS_CTE}
SELECT count(*) AS n_ratings, count(score) AS n_scored, sqrt(avg((rating - score) ** 2)) AS rmse,
       avg(abs(rating - score)) AS mae, 0.1 * sum(user_square + movie_square) AS penalty,
       sum((rating - score) ** 2) + penalty AS loss
FROM scored
"""

ERROR_BY_ACTIVITY = f"""
WITH {SCORED_RATINGS_CTE},
banded AS (
    SELECT score - rating AS error,
           (10 ** floor(log10(count(*) OVER (PARTITION BY user_id))))::BIGINT AS users,
           (10 ** floor(log10(count(*) OVER (PARTITION BY movie_id))))::BIGINT AS movies
    FROM scored)
SELECT coalesce(users, 0) AS user_band, coalesce(movies, 0) AS movie_band, count(*) AS n_scored,
       avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
FROM banded WHERE error IS NOT NULL
GROUP BY CUBE (users, movies) HAVING count(*) > 0
"""

MONTHLY_MODEL_DRIFT = f"""
WITH {SCORED_RATINGS_CTE}
SELECT strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) FILTER (user_square IS NULL) AS n_new_users,
       count(DISTINCT movie_id) FILTER (movie_square IS NULL) AS n_new_movies,
       count(score) AS n_scored, count(score) / count(*) AS coverage,
       sqrt(avg((rating - score) ** 2)) AS rmse
FROM scored WHERE rated_at > 0 GROUP BY month
"""

RANKING_METRICS = f"""
WITH {SCORE_MATRIX_CTE}, {FINITE_RATINGS_CTE},
history AS (SELECT * FROM ratings WHERE rated_at IS NULL OR rated_at < 1704067200),
targets AS (SELECT * FROM finite WHERE rated_at >= 1704067200 AND rating >= 4),
lists AS (
    SELECT user_id, movie_id, {LIST_RANK}
    FROM cells SEMI JOIN targets USING (user_id) ANTI JOIN history USING (user_id, movie_id)
    QUALIFY rank <= 10),
hits AS (
    SELECT user_id, count(*) AS n_targets, count(rank) AS n_hits, min(rank) AS best,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM targets SEMI JOIN user_factors USING (user_id) LEFT JOIN lists USING (user_id, movie_id)
    GROUP BY user_id)
SELECT user_id, n_targets, n_hits, n_hits / 10 AS precision, n_hits / n_targets AS recall,
       coalesce(1 / best, 0) AS reciprocal_rank,
       gain / list_sum([1 / log2(r + 2) FOR r IN range(least(10, n_targets))]) AS ndcg
FROM hits
"""

FULL_RANKING_AUC = f"""
WITH {SCORE_MATRIX_CTE}, {SCORED_RATINGS_CTE},
positives AS (SELECT user_id, score FROM scored WHERE is_test AND score IS NOT NULL),
unrated AS (SELECT * FROM cells ANTI JOIN ratings USING (user_id, movie_id)),
contests AS (
    SELECT user_id, count(*) AS n_pairs, avg((sign(p.score - n.score) + 1) / 2) AS auc
    FROM positives p JOIN unrated n USING (user_id) GROUP BY user_id)
SELECT user_id, count(*) AS n_positive, coalesce(n_pairs, 0) // count(*) AS n_negative, auc
FROM positives LEFT JOIN contests USING (user_id) GROUP BY user_id, n_pairs, auc
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {RECOMMENDATIONS_CTE}, {FINITE_RATINGS_CTE}
SELECT m.movie_id, count(rank) AS n_lists, count(r.user_id) AS n_already_rated,
       avg(rank) AS mean_rank,
       count(rank) / greatest(sum(count(rank)) OVER (), 1) AS slot_share,
       (SELECT count(*) FROM finite f WHERE f.movie_id = m.movie_id) AS n_ratings
FROM movie_factors m LEFT JOIN lists l ON l.movie_id = m.movie_id
     LEFT JOIN ratings r ON r.user_id = l.user_id AND r.movie_id = l.movie_id
GROUP BY m.movie_id
"""

RECOMMENDATION_GENRE_BALANCE = f"""
WITH {RECOMMENDATIONS_CTE}, {FINITE_RATINGS_CTE}, {GENRES_CTE},
events AS (
    SELECT movie_id, true AS listed FROM lists
    UNION ALL SELECT movie_id, false FROM finite WHERE rating >= 4),
totals AS (
    SELECT count(*) FILTER (listed) AS all_entries, count(*) FILTER (NOT listed) AS all_likes
    FROM events)
SELECT genre, count(*) FILTER (listed) AS n_entries, count(*) FILTER (NOT listed) AS n_likes,
       n_entries / greatest(all_entries, 1) AS entry_share,
       n_likes / greatest(all_likes, 1) AS like_share, entry_share / nullif(like_share, 0) AS lift
FROM events JOIN genres USING (movie_id), totals GROUP BY genre, all_entries, all_likes
"""
