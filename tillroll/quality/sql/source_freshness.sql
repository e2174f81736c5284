SELECT *, date_sub('second', max_loaded_at, TIMESTAMP '2025-01-02') AS age_seconds
FROM (SELECT 'raw_orders' AS source_table, max(ordered_at) AS max_loaded_at FROM raw_orders
      UNION ALL SELECT 'raw_stores', max(opened_at) FROM raw_stores)
