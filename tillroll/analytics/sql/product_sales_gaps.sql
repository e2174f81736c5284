WITH selling AS (
    SELECT location_id, product_id, order_date AS last_sold,
           lead(order_date) OVER (PARTITION BY location_id, product_id ORDER BY order_date)
               AS next_sold
    FROM (SELECT DISTINCT location_id, product_id, order_date FROM ${_sales})
    WHERE order_date IS NOT NULL
)
SELECT selling.*, count(*) AS missed_days
FROM selling
JOIN (SELECT DISTINCT location_id, order_date FROM ${_store_orders}) USING (location_id)
WHERE order_date > last_sold AND order_date < next_sold
GROUP BY ALL
HAVING count(*) >= 7
