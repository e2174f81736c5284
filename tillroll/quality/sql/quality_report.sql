WITH item_mart AS ${mart_order_items},
order_mart AS ${mart_orders},
customer_mart AS ${mart_customers},
model_keys (model, target, value) AS (
    SELECT 'stg_customers', 'customer_id', id FROM raw_customers
    UNION ALL SELECT 'stg_locations', 'location_id', id FROM raw_stores
    UNION ALL SELECT 'stg_order_items', 'order_item_id', id FROM raw_items
    UNION ALL SELECT 'stg_orders', 'order_id', id FROM raw_orders
    UNION ALL SELECT 'stg_products', 'product_id', sku FROM raw_products
    UNION ALL SELECT 'stg_supplies', 'supply_uuid', supply_uuid FROM ${stg_supplies}
    UNION ALL SELECT 'order_items', 'order_item_id', order_item_id FROM item_mart
    UNION ALL SELECT 'orders', 'order_id', order_id FROM order_mart
    UNION ALL SELECT 'customers', 'customer_id', customer_id FROM customer_mart
), key_counts AS (
    SELECT model, target, value, count(k.model) AS n
    FROM (VALUES ('stg_customers', 'customer_id'), ('stg_locations', 'location_id'),
                 ('stg_order_items', 'order_item_id'), ('stg_orders', 'order_id'),
                 ('stg_products', 'product_id'), ('stg_supplies', 'supply_uuid'),
                 ('order_items', 'order_item_id'), ('orders', 'order_id'),
                 ('customers', 'customer_id')) AS declared (model, target)
    LEFT JOIN model_keys k USING (model, target)
    GROUP BY ALL
)
SELECT model, 'not_null' AS check_name, target, sum(if(value IS NULL, n, 0))::BIGINT AS failures
FROM key_counts GROUP BY model, target
UNION ALL SELECT model, 'unique', target, count(value) FILTER (n > 1)
FROM key_counts GROUP BY model, target
UNION ALL SELECT 'stg_order_items', 'not_null', 'order_id', count(*)
FROM raw_items WHERE order_id IS NULL
UNION ALL SELECT 'stg_order_items', 'relationships', 'order_id', count(order_id)
FROM raw_items i ANTI JOIN raw_orders o ON o.id = i.order_id
UNION ALL SELECT 'order_items', 'relationships', 'order_id', count(order_id)
FROM item_mart ANTI JOIN order_mart USING (order_id)
UNION ALL SELECT 'orders', 'relationships', 'customer_id', count(customer_id)
FROM order_mart ANTI JOIN raw_customers ON id = customer_id
UNION ALL SELECT 'customers', 'accepted_values', 'customer_type', count(DISTINCT customer_type)
FROM customer_mart WHERE customer_type NOT IN ('new', 'returning')
UNION ALL SELECT 'stg_orders', 'expression', 'order_total', count(*)
FROM raw_orders WHERE order_total - tax_paid <> subtotal
UNION ALL SELECT 'orders', 'expression', 'order_items_subtotal', count(*)
FROM order_mart WHERE order_items_subtotal <> subtotal
UNION ALL SELECT 'orders', 'expression', 'order_total', count(*)
FROM order_mart WHERE order_total <> subtotal + tax_paid
UNION ALL SELECT 'customers', 'expression', 'lifetime_spend', count(*)
FROM customer_mart WHERE lifetime_spend <> lifetime_spend_pretax + lifetime_tax_paid
