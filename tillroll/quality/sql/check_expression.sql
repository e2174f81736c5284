SELECT rule, row_id, l::DECIMAL(26, 2) AS left_value, r::DECIMAL(26, 2) AS right_value
FROM (SELECT 'net', order_id, order_total - tax_paid, subtotal FROM ${stg_orders}
      UNION ALL SELECT 'gross', order_id, order_total, subtotal + tax_paid FROM ${stg_orders}
      UNION ALL SELECT 'items', order_id, order_items_subtotal, subtotal FROM ${mart_orders}
      UNION ALL
      SELECT 'lifetime', customer_id, lifetime_spend_pretax + lifetime_tax_paid, lifetime_spend
      FROM ${mart_customers}) AS sides (rule, row_id, l, r)
WHERE l <> r
