SELECT sku AS product_id, sum(cost * 0.01)::DECIMAL(26, 2) AS supply_cost
FROM raw_supplies
GROUP BY ALL
