SELECT location_id, floor((order_date - opening_day) / 7)::INTEGER AS week_number,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount)::DECIMAL(26, 2) AS revenue
FROM ${_store_orders}
JOIN (SELECT id AS location_id, min(opened_at)::DATE AS opening_day FROM raw_stores GROUP BY id)
    USING (location_id)
WHERE opening_day IS NOT NULL
GROUP BY ALL
