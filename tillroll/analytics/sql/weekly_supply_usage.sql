SELECT location_id, date_trunc('week', order_date)::DATE AS week_start, s.id AS supply_id,
       count(*) AS uses, ifnull(sum(cost * 0.01), 0)::DECIMAL(26, 2) AS total_cost,
       ifnull(sum(cost * 0.01) FILTER (perishable), 0)::DECIMAL(26, 2) AS perishable_cost
FROM ${_sales} JOIN raw_supplies s ON s.sku = product_id
WHERE order_date IS NOT NULL
GROUP BY ALL
