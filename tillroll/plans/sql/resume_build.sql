SELECT model, if(model IN ('orders', 'customers', 'daily_sales'), 2, 1) AS built_in_run,
       row_count, control_total
FROM ${full_build}
WHERE kind = 'table'
