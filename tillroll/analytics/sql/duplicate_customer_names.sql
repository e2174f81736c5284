-- Two names match when the same text stands before and after at most one character of each.
WITH names AS (
    SELECT DISTINCT id, trim(regexp_replace(
               translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[ \t\r\n]+', ' ', 'g'), ' ') AS spelling
    FROM raw_customers
    WHERE id IS NOT NULL AND length(spelling) >= 6
), cuts AS (
    SELECT id, left(spelling, place) AS head, substr(spelling, place + 1 + unnest([0, 1])) AS tail
    FROM (SELECT *, unnest(generate_series(0, length(spelling))) AS place FROM names)
)
SELECT a.id AS customer_id, count(DISTINCT b.id) AS match_count, min(b.id) AS first_match_id
FROM cuts a JOIN cuts b ON a.head = b.head AND a.tail = b.tail AND a.id <> b.id
GROUP BY ALL
