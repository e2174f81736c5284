WITH known_then AS (
    SELECT * FROM raw_order_changes WHERE changed_at <= TIMESTAMP '2025-01-03 03:00:00'
)
SELECT * FROM raw_orders ANTI JOIN known_then USING (id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at)
FROM known_then
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'delete'
