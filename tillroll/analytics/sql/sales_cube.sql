SELECT grouping(order_month, location_id, product_type)::INTEGER AS rolled_up,
       order_month, location_id, product_type, count(*) AS units,
       count(DISTINCT order_id) AS order_count, ifnull(sum(price), 0)::DECIMAL(26, 2) AS revenue
FROM ${_units}
GROUP BY CUBE (order_month, location_id, product_type)
HAVING count(*) > 0
