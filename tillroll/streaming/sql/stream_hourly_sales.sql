SELECT store_id AS location_id, date_trunc('hour', ordered_at) AS hour_start,
       count(*) AS order_count, ifnull(sum(order_total * 0.01), 0)::DECIMAL(26, 2) AS takings
FROM raw_orders
WHERE ordered_at IS NOT NULL
GROUP BY ALL
