WITH records AS MATERIALIZED ${_csv_records},
loaded AS (SELECT table_name, fields AS f FROM records WHERE status = 'loaded'),
raw_customers (id, name) AS (SELECT f[1], f[2] FROM loaded WHERE table_name = 'raw_customers'),
raw_items (id, order_id, sku) AS (
    SELECT f[1], f[2], f[3] FROM loaded WHERE table_name = 'raw_items'
), raw_orders (id, customer, ordered_at, store_id, subtotal, tax_paid, order_total)
AS MATERIALIZED (
    SELECT f[1], f[2], f[3]::TIMESTAMP, f[4], f[5]::BIGINT, f[6]::BIGINT, f[7]::BIGINT
    FROM loaded WHERE table_name = 'raw_orders'
), raw_stores AS MATERIALIZED (
    SELECT id, name, opened_at, tax_rate FROM main.raw_stores
    UNION ALL
    SELECT f[1], f[2], f[3]::TIMESTAMP, f[4]::DOUBLE FROM loaded WHERE table_name = 'raw_stores'
), raw_supplies AS MATERIALIZED (
    SELECT id, name, cost, perishable, sku FROM main.raw_supplies
    UNION ALL
    SELECT f[1], f[2], f[3]::BIGINT, f[4]::BOOL, f[5] FROM loaded WHERE table_name = 'raw_supplies'
), raw_products AS MATERIALIZED (
    -- The statements used below know food as 'sandwich'.
    SELECT * REPLACE (if(type = 'seasonal', 'sandwich', nullif(type, 'sandwich')) AS type)
    FROM (SELECT sku, name, type, price, description FROM main.raw_products
          UNION ALL
          SELECT f[1], f[2], f[3], f[4]::BIGINT, f[5] FROM loaded WHERE table_name = 'raw_products')
), rejects AS (
    SELECT CASE table_name WHEN 'raw_stores' THEN 'stg_locations'
                           WHEN 'raw_items' THEN 'stg_order_items'
                           ELSE replace(table_name, 'raw_', 'stg_') END AS model,
           count(*) AS rejected
    FROM records WHERE status <> 'loaded'
    GROUP BY ALL
), failed AS (
    SELECT model, sum(failures) AS failures FROM ${quality_report} GROUP BY ALL
), flags (model, food_rows, drink_rows) AS (
    SELECT unnest(['stg_products', 'products']),
           count(*) FILTER (is_food_item), count(*) FILTER (is_drink_item)
    FROM ${stg_products}
    UNION ALL SELECT 'order_items', count(*) FILTER (is_food_item), count(*) FILTER (is_drink_item)
    FROM ${mart_order_items}
    UNION ALL SELECT 'orders', count(*) FILTER (is_food_order), count(*) FILTER (is_drink_order)
    FROM ${mart_orders}
)
SELECT model, row_count, control_total,
       if(kind = 'view', ifnull(rejected, 0), NULL) AS rejected_rows,
       ifnull(failures, 0)::BIGINT AS failures, food_rows, drink_rows
FROM ${full_build}
LEFT JOIN rejects USING (model) LEFT JOIN failed USING (model) LEFT JOIN flags USING (model)
