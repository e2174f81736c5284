SELECT id AS location_id, name AS location_name, tax_rate, opened_at::DATE AS opened_date
FROM raw_stores
