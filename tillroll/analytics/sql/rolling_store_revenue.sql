WITH daily AS (
    SELECT location_id, order_date, sum(amount) AS amount FROM ${_store_orders} GROUP BY ALL
), calendar AS (
    SELECT location_id,
           unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS today
    FROM daily GROUP BY location_id
)
SELECT location_id, today AS order_date,
       sum(if(d.order_date = today, amount, 0))::DECIMAL(26, 2) AS revenue,
       sum(if(d.order_date > today - 7, amount, 0))::DECIMAL(26, 2) AS revenue_7d,
       sum(if(d.order_date > today - 28, amount, 0))::DECIMAL(26, 2) AS revenue_28d,
       sum(if(year(d.order_date) = year(today), amount, 0))::DECIMAL(26, 2) AS revenue_ytd
FROM calendar JOIN daily d USING (location_id)
WHERE d.order_date <= today
GROUP BY location_id, today
