WITH RECURSIVE edges AS (
    SELECT customer_id AS a, linked_id AS b FROM raw_customer_links
    UNION SELECT linked_id, customer_id FROM raw_customer_links
), reached (origin, account) AS (
    SELECT id, id FROM (SELECT id FROM raw_customers UNION SELECT a FROM edges) WHERE id IS NOT NULL
    UNION SELECT origin, b FROM reached JOIN edges ON a = account WHERE b > origin
), members AS (SELECT account AS customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       ifnull(sum(lifetime_spend) OVER (PARTITION BY group_id), 0)::DECIMAL(26, 2) AS group_spend
FROM members LEFT JOIN ${customer_lifetime_spend} USING (customer_id)
