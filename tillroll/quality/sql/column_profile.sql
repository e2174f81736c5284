WITH cells AS (
    SELECT 'raw_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_items)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_stores', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_stores)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_supplies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_supplies)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT table_name, column_name, value, count(cells.table_name) AS n
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('raw_customers', 'raw_orders', 'raw_items', 'raw_stores', 'raw_products',
                         'raw_supplies')
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(regexp_full_match(value, ' *'), n, 0))::BIGINT AS blank_count,
       count(value) AS distinct_count, max(if(value IS NULL, 0, n)) AS top_count
FROM counts
GROUP BY ALL
