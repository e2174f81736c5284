WITH marked AS (
    SELECT *, ifnull(ordered_at > lag(ordered_at) OVER in_time + INTERVAL 30 MINUTE, true) AS opens
    FROM raw_orders
    WHERE customer IS NOT NULL AND store_id IS NOT NULL AND ordered_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer, store_id ORDER BY ordered_at)
), placed AS (
    SELECT *, max(if(opens, ordered_at, NULL))
               OVER (PARTITION BY customer, store_id ORDER BY ordered_at) AS visit_start
    FROM marked
)
SELECT customer AS customer_id, store_id AS location_id, visit_start, max(ordered_at) AS visit_end,
       count(*) AS order_count, ifnull(sum(order_total * 0.01), 0)::DECIMAL(26, 2) AS spend
FROM placed
GROUP BY ALL
