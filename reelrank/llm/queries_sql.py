"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

CHAT_PERSPECTIVES = r"""
WITH messages AS (
    SELECT conv_id, role, coalesce(text, '') AS content, length(content) + 50 AS size,
           row_number() OVER (
               PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, content) AS place
    FROM conversations),
parts AS (
    SELECT *, (sum(size) OVER (PARTITION BY conv_id ORDER BY place) - size) // 1000000 AS part
    FROM messages),
participants AS (SELECT DISTINCT conv_id, role AS assistant FROM messages WHERE role <> 'system'),
lines AS (
    SELECT parts.conv_id, assistant, part, place, role = assistant AS is_own,
           replace(content, '<|im_', '<\|im_') || '<|im_end|>' AS body,
           '<|im_start|>' || CASE
               WHEN is_own THEN 'assistant' WHEN role = 'system' THEN 'system'
               WHEN role IS NULL THEN 'user'
               ELSE 'user name=' || regexp_replace(replace(role, '<|im_', '<\|im_'), '\s', '_', 'g')
           END || chr(10) || body || chr(10) AS line
    FROM parts JOIN participants ON parts.conv_id IS NOT DISTINCT FROM participants.conv_id),
placed AS (
    SELECT *, (sum(length(line)) OVER (
        PARTITION BY conv_id, assistant, part ORDER BY place))::BIGINT - 1 AS stop
    FROM lines)
SELECT conv_id, assistant, part::BIGINT AS part, count(*) AS n_messages,
       string_agg(line, '' ORDER BY place) AS text,
       coalesce(list({'start': stop - length(body), 'end': stop} ORDER BY place)
           FILTER (is_own), []) AS mask,
       sum(if(is_own, length(body), 0))::BIGINT AS n_trained_chars
FROM placed GROUP BY conv_id, assistant, part
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda at_word: array_to_string(words[at_word:at_word + 2], ' '))) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_both
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
similar_docs AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_both >= 90 * (a.size + b.size - n_both)),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN similar_docs ON one = target)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(target) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
