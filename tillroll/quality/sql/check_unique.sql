SELECT model, key_value, count(*) AS n_records
FROM (SELECT 'stg_customers' AS model, id AS key_value FROM raw_customers
      UNION ALL SELECT 'stg_locations', id FROM raw_stores
      UNION ALL SELECT 'stg_order_items', id FROM raw_items
      UNION ALL SELECT 'stg_orders', id FROM raw_orders
      UNION ALL SELECT 'stg_products', sku FROM raw_products
      UNION ALL SELECT 'stg_supplies', supply_uuid FROM ${stg_supplies})
GROUP BY ALL
HAVING count(key_value) > 1
