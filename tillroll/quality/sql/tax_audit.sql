SELECT *, (tax_paid - expected_tax)::DECIMAL(16, 2) AS difference
FROM (
    SELECT order_id, location_id, tax_paid,
           round(subtotal::DECIMAL(30, 2) * (
               SELECT round(max(tax_rate)::VARCHAR::DECIMAL(30, 20), 4)::DECIMAL(5, 4)
               FROM raw_stores WHERE id = location_id AND tax_rate BETWEEN 0 AND 1
           ), 2)::DECIMAL(16, 2) AS expected_tax
    FROM ${stg_orders}
)
WHERE tax_paid <> expected_tax
