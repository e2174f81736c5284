SELECT fields[1] AS id, fields[2] AS name
FROM ${_csv_records}
WHERE table_name = 'raw_customers' AND status = 'loaded'
