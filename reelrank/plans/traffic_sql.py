"""DuckDB reference SQL for the queries in :mod:`reelrank.plans.traffic`."""

from reelrank.plans.shared_sql import (
    ACCEPTED_SUBMISSIONS_CTE,
    VALID_REQUESTS_CTE,
    HALF_HOUR_US,
    INTEGER_PATTERN,
    RECOMMENDATIONS_CTE,
    NUMBER_PATTERN,
    VALID_SUBMISSIONS_CTE,
    integer,
    number,
)

ADD_RATINGS = f"""
WITH {ACCEPTED_SUBMISSIONS_CTE}
SELECT user_id, movie_id, rating, rated_at FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, 0 FROM accepted
"""

VALIDATE_SUBMISSIONS = " UNION ALL ".join(
    f"""
SELECT seq, '{field}' AS field, {field} AS raw_value, CASE
    WHEN coalesce(trim({field}, ' '), '') = '' THEN 'missing'
    WHEN regexp_full_match(trim({field}, ' '), {pattern}) THEN 'out_of_range'
    ELSE 'not_a_number' END AS fault
FROM submissions WHERE {parse(field)} IS NULL"""
    for field, pattern, parse in (
        ("user_id", INTEGER_PATTERN, integer),
        ("movie_id", INTEGER_PATTERN, integer),
        ("rating", NUMBER_PATTERN, number),
    )
)

RETRAIN_BATCHES = f"""
WITH {ACCEPTED_SUBMISSIONS_CTE}
SELECT batch_no, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) = 100 AS is_full
FROM (SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 100 AS batch_no FROM accepted)
GROUP BY batch_no
"""

REFUSED_RERATINGS = f"""
WITH {ACCEPTED_SUBMISSIONS_CTE},
refused AS (
    SELECT user_id, movie_id, count(*) AS n_refused, max(seq) AS last_seq,
           arg_max(rating, seq) AS last_rating
    FROM posts ANTI JOIN accepted USING (seq) GROUP BY user_id, movie_id),
kept AS (
    SELECT user_id, movie_id, true AS was_stored, rating AS kept_rating FROM ratings
    UNION ALL
    SELECT user_id, movie_id, false, rating FROM accepted)
SELECT user_id, movie_id, n_refused, was_stored, kept_rating, last_seq, last_rating,
       kept_rating IS DISTINCT FROM last_rating AS differs
FROM refused JOIN kept USING (user_id, movie_id)
"""

RESOLVE_REQUESTS = f"""
WITH parsed AS (SELECT request_id, user_id AS typed, {integer("user_id")} AS id FROM requests)
SELECT DISTINCT request_id, id AS user_id, CASE
    WHEN coalesce(trim(typed, ' '), '') = '' THEN 'empty'
    WHEN id IS NULL THEN 'invalid'
    WHEN id IN (SELECT user_id FROM user_factors) THEN 'known'
    ELSE 'unknown' END AS status
FROM parsed
"""

REQUEST_HIT_RATE = f"""
WITH {RECOMMENDATIONS_CTE}, {VALID_REQUESTS_CTE}, {VALID_SUBMISSIONS_CTE},
outcomes AS (
    SELECT make_timestamp(asked_us)::DATE AS day, count(p.seq) > 0 AS followed,
           count(l.rank) > 0 AS hit
    FROM asked a SEMI JOIN user_factors USING (user_id)
         LEFT JOIN posts p
           ON p.user_id = a.user_id AND posted_us - asked_us BETWEEN 1 AND {HALF_HOUR_US}
         LEFT JOIN lists l ON l.user_id = p.user_id AND l.movie_id = p.movie_id
    WHERE asked_us IS NOT NULL GROUP BY request_id, asked_us)
SELECT day, count(*) AS n_requests, count(*) FILTER (followed) AS n_followed,
       count(*) FILTER (hit) AS n_hit, n_hit / n_requests AS hit_rate
FROM outcomes GROUP BY day
"""

REQUEST_MODEL_STALENESS = f"""
WITH {ACCEPTED_SUBMISSIONS_CTE}, {VALID_REQUESTS_CTE},
replayed AS (
    SELECT user_id, posted_us, row_number() OVER (ORDER BY posted_us, seq) AS number
    FROM accepted WHERE posted_us IS NOT NULL),
counted AS (
    SELECT request_id, user_id, (SELECT count(*) FROM replayed WHERE posted_us < asked_us) AS n
    FROM asked WHERE asked_us IS NOT NULL)
SELECT request_id, c.user_id, n // 100 AS version, n % 100 AS n_pending,
       count(number) AS n_own_pending
FROM counted c
     LEFT JOIN replayed r ON r.user_id = c.user_id AND number > n - n % 100 AND number <= n
GROUP BY request_id, c.user_id, n
"""
