WITH visits AS (SELECT DISTINCT customer_id, order_date AS seen FROM ${_customer_orders}),
calendar AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS order_date
    FROM visits
)
SELECT order_date, count(DISTINCT customer_id) FILTER (seen = order_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (seen > order_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d
FROM calendar LEFT JOIN visits ON seen BETWEEN order_date - 27 AND order_date
GROUP BY ALL
