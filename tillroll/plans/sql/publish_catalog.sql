WITH built AS ${full_build},
changed_orders AS ${merge_order_changes},
rebuilt AS (WITH raw_orders AS (FROM changed_orders) FROM ${full_build})
SELECT 'built' AS stage, * FROM built
UNION ALL SELECT 'changed', * FROM built WHERE kind = 'table'
UNION ALL SELECT 'changed', * FROM rebuilt WHERE kind = 'view'
UNION ALL SELECT 'rebuilt', * FROM rebuilt
