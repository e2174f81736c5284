WITH merged AS ${merge_order_changes}
SELECT * FROM (WITH raw_orders AS (FROM merged) SELECT * FROM ${mart_customers})
