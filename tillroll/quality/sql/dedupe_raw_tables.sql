WITH counted (table_name, source_rows, keyed_rows, distinct_keys) AS (
    SELECT 'raw_customers', count(*), count(id), count(DISTINCT id) FROM raw_customers
    UNION ALL SELECT 'raw_orders', count(*), count(id), count(DISTINCT id) FROM raw_orders
    UNION ALL SELECT 'raw_items', count(*), count(id), count(DISTINCT id) FROM raw_items
    UNION ALL SELECT 'raw_stores', count(*), count(id), count(DISTINCT id) FROM raw_stores
    UNION ALL SELECT 'raw_products', count(*), count(sku), count(DISTINCT sku) FROM raw_products
    UNION ALL SELECT 'raw_supplies', count(*), count(id || sku),
                     count(DISTINCT [id, sku]) FILTER (id || sku IS NOT NULL)
    FROM raw_supplies
)
SELECT table_name, source_rows, source_rows - keyed_rows + distinct_keys AS kept_rows FROM counted
