SELECT 'customer_type' AS column_name, customer_type AS value, count(*) AS n_records
FROM ${mart_customers} WHERE customer_type NOT IN ('new', 'returning') GROUP BY customer_type
UNION ALL SELECT 'product_type', product_type, count(*)
FROM ${mart_order_items} WHERE product_type NOT IN ('sandwich', 'beverage') GROUP BY product_type
