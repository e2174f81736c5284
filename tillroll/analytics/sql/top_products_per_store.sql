SELECT *, rank() OVER (PARTITION BY location_id, order_month ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT location_id, order_month, product_id, count(*) AS units,
           sum(price)::DECIMAL(26, 2) AS revenue
    FROM ${_units}
    WHERE location_id IS NOT NULL AND order_month IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
QUALIFY revenue_rank <= 5
