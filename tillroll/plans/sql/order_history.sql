SELECT change_id, id AS order_id, customer AS customer_id,
       (order_total * 0.01)::DECIMAL(16, 2) AS order_total, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to
      FROM (SELECT DISTINCT * FROM raw_order_changes))
WHERE op <> 'delete'
