SELECT ordered_at::DATE AS order_date, count(*) AS order_count,
       min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
FROM raw_orders
GROUP BY ALL
