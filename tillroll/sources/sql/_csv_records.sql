-- Every delivered record with its status and its fields as text.
WITH layout (table_name, header, types) AS (
    VALUES ('raw_customers', 'id,name', ['text', 'text']),
           ('raw_orders', 'id,customer,ordered_at,store_id,subtotal,tax_paid,order_total',
            ['text', 'text', 'time', 'text', 'integer', 'integer', 'integer']),
           ('raw_items', 'id,order_id,sku', ['text', 'text', 'text']),
           ('raw_stores', 'id,name,opened_at,tax_rate', ['text', 'text', 'time', 'rate']),
           ('raw_products', 'sku,name,type,price,description',
            ['text', 'text', 'text', 'integer', 'text']),
           ('raw_supplies', 'id,name,cost,perishable,sku',
            ['text', 'text', 'integer', 'flag', 'text'])
), split AS (
    SELECT l.*, header, types,
           regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1) AS pieces,
           [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS fields
    FROM raw_csv_lines l JOIN layout USING (table_name)
    WHERE line_no <> 1
)
SELECT line_id, table_name, fields,
       CASE
           WHEN NOT ifnull((
               SELECT bool_and(lower(h.line) = r.header) FROM raw_csv_lines h
               WHERE h.line_no = 1 AND h.file_name = r.file_name AND h.table_name = r.table_name
           ), false) THEN 'bad_header'
           WHEN len(pieces) <> len(types) OR array_to_string(pieces, ',') <> line THEN 'malformed'
           WHEN list_contains([
               CASE types[i]
                   WHEN 'integer' THEN regexp_full_match(fields[i], '-?[0-9]+')
                       AND try_cast(fields[i] AS BIGINT) IS NOT NULL
                   WHEN 'rate' THEN regexp_full_match(fields[i], '[0-9]+(\.[0-9]+)?')
                   WHEN 'flag' THEN lower(fields[i]) IN ('true', 'false')
                   WHEN 'time' THEN try_cast(fields[i] AS TIMESTAMP) IS NOT NULL
                       AND regexp_full_match(
                           fields[i], '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
               END
               FOR i IN generate_series(1, len(types)) IF fields[i] IS NOT NULL
           ], false) THEN 'bad_value'
           ELSE 'loaded'
       END AS status
FROM split r
