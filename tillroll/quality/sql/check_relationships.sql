SELECT *
FROM (SELECT 'item_order' AS relation, i.id AS child_id, order_id AS missing_key
      FROM raw_items i ANTI JOIN raw_orders o ON o.id = i.order_id
      UNION ALL SELECT 'item_product', id, sku FROM raw_items ANTI JOIN raw_products USING (sku)
      UNION ALL SELECT 'order_customer', o.id, customer
      FROM raw_orders o ANTI JOIN raw_customers c ON c.id = o.customer
      UNION ALL SELECT 'order_store', o.id, store_id
      FROM raw_orders o ANTI JOIN raw_stores s ON s.id = o.store_id)
WHERE missing_key IS NOT NULL
