SELECT * FROM raw_orders ANTI JOIN raw_order_changes USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at)
FROM raw_order_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'delete'
