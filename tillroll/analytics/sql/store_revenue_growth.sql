WITH monthly AS (
    SELECT location_id, order_month, sum(amount)::DECIMAL(26, 2) AS revenue
    FROM ${_store_orders} GROUP BY ALL
)
SELECT m.*, (m.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE AS month_growth,
       (m.revenue - y.revenue)::DOUBLE / y.revenue::DOUBLE AS year_growth
FROM monthly m
LEFT JOIN monthly b ON b.location_id = m.location_id AND b.revenue > 0
    AND b.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.location_id = m.location_id AND y.revenue > 0
    AND y.order_month = m.order_month - INTERVAL 12 MONTH
