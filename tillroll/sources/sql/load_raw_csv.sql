SELECT table_name, count(*) FILTER (status = 'loaded') AS loaded_rows,
       count(*) FILTER (status <> 'loaded') AS rejected_rows,
       ifnull(sum(len(fields) - list_count(fields)) FILTER (status = 'loaded'), 0)::BIGINT
           AS null_fields
FROM unnest(['raw_customers', 'raw_orders', 'raw_items', 'raw_stores', 'raw_products',
             'raw_supplies']) AS wanted (table_name)
LEFT JOIN ${_csv_records} USING (table_name)
GROUP BY ALL
