WITH leaders AS (
    SELECT product_id, order_date, sum(price) AS takings
    FROM ${_units}
    WHERE order_date IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id, order_date
    QUALIFY rank() OVER (PARTITION BY order_date ORDER BY takings DESC) <= 3
), starts AS (
    FROM leaders l
    ANTI JOIN leaders e ON e.product_id = l.product_id AND e.order_date = l.order_date - 1
)
SELECT l.product_id, s.order_date AS start_date, max(l.order_date) AS end_date,
       count(*) AS streak_days, sum(l.takings)::DECIMAL(26, 2) AS revenue
FROM leaders l ASOF JOIN starts s ON s.product_id = l.product_id AND l.order_date >= s.order_date
GROUP BY ALL
