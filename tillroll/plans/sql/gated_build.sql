-- A model is skipped exactly when some model upstream of it is over the limit.
WITH RECURSIVE reads (model, input) AS (
    VALUES ('locations', 'stg_locations'), ('products', 'stg_products'),
           ('supplies', 'stg_supplies'), ('order_items', 'stg_order_items'),
           ('order_items', 'stg_orders'), ('order_items', 'stg_products'),
           ('order_items', 'stg_supplies'), ('orders', 'stg_orders'), ('orders', 'order_items'),
           ('customers', 'stg_customers'), ('customers', 'orders'), ('daily_sales', 'order_items')
), checked AS (
    SELECT model, row_count, ifnull(max(failures), 0) AS worst
    FROM ${full_build} LEFT JOIN ${quality_report} USING (model)
    GROUP BY ALL
), skipped AS (
    SELECT r.model FROM reads r JOIN checked c ON c.model = r.input WHERE worst * 20 > row_count
    UNION SELECT r.model FROM reads r JOIN skipped s ON s.model = r.input
)
SELECT model,
       CASE WHEN worst * 20 > row_count THEN 'failed' WHEN worst > 0 THEN 'warned' ELSE 'passed' END
           AS status,
       row_count, worst AS worst_failures
FROM checked ANTI JOIN skipped USING (model)
UNION ALL SELECT model, 'skipped', NULL, NULL FROM skipped
