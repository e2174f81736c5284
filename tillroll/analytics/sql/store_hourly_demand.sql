WITH hours AS (
    SELECT location_id, order_date, isodow(order_date)::INTEGER AS weekday,
           hour(ordered_at)::INTEGER AS hour_of_day, count(*) AS n
    FROM ${_store_orders} GROUP BY ALL
)
SELECT location_id, weekday, hour_of_day, sum(n)::BIGINT AS order_count,
       sum(n)::DOUBLE / max(dates) AS mean_orders, max(n) AS peak_orders
FROM hours
JOIN (SELECT location_id, weekday, count(DISTINCT order_date) AS dates FROM hours GROUP BY ALL)
    USING (location_id, weekday)
GROUP BY ALL
