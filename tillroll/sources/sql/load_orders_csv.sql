SELECT line_id, status, kept[1] AS id, kept[2] AS customer, kept[3]::TIMESTAMP AS ordered_at,
       kept[4] AS store_id, kept[5]::BIGINT AS subtotal, kept[6]::BIGINT AS tax_paid,
       kept[7]::BIGINT AS order_total
FROM (SELECT *, if(status = 'loaded' AND table_name = 'raw_orders', fields, NULL) AS kept
      FROM ${_csv_records})
WHERE table_name = 'raw_orders'
