"""Reference DuckDB SQL for three of the jobs. Tests compare job output against these queries."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

LINE_DEDUP_DIGESTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS place, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT place, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM split
), keyed AS MATERIALIZED (
    SELECT
        *,
        coalesce(doc_id, 9223372036854775807) AS document,
        translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND document > min(document) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')
    ) AS kept_sha256
FROM judged
GROUP BY place, doc_id
"""

URL_VERDICTS = r"""
WITH parsed AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), matched AS (
    SELECT
        *,
        CASE
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/'
        END AS rule,
        regexp_matches(
            host,
            '(^|[.@])((ads-track|casino-win|cheap-pills|free-bets|spam-farm)\.example\.com'
            || '|adult-x\.example\.net)\.?(:\d*)?$'
        ) AS listed
    FROM parsed
)
SELECT
    page_id,
    host,
    path,
    rule,
    if(coalesce(rule IN ('net/', 'example.com/de/'), listed), 'block', 'allow') AS verdict,
    listed
FROM matched
"""
