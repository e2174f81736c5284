SELECT fields[1] AS id, fields[2] AS order_id, fields[3] AS sku
FROM ${_csv_records}
WHERE table_name = 'raw_items' AND status = 'loaded'
