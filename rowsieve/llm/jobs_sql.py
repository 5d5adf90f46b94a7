"""DuckDB reference queries for the jobs whose results can be expressed in SQL."""

REMOVALS_PER_FILTER_ORDER_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, CAST(step AS INT) AS step, filter_order[step] AS letter,
           string_split(filter_order, '')[1:step - 1] AS earlier
    FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS original
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS is_good, toxic = 1 AS is_toxic, count(*) AS n, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * list_unique(words) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > original, 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id) GROUP BY ALL
), met AS (
    SELECT *, contains(failed, letter) AS fails,
           NOT list_has_any(string_split(failed, ''), earlier) AS reached
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           CAST(sum(if(reached AND NOT fails, n, 0)) AS BIGINT) AS kept,
           CAST(sum(if(reached AND fails, n, 0)) AS BIGINT) AS removed,
           CAST(sum(if(NOT reached AND fails, n, 0)) AS BIGINT) AS redundant,
           CAST(sum(if(failed = letter, n, 0)) AS BIGINT) AS unique_fails,
           CAST(sum(if(reached AND fails AND is_good, n, 0)) AS BIGINT) AS good_lost,
           CAST(sum(if(reached AND fails AND is_toxic, n, 0)) AS BIGINT) AS toxic_lost
    FROM met GROUP BY ALL
)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM counted
"""
