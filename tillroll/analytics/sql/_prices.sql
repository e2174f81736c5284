-- The price that each product has from each of its save times on.
SELECT sku, updated_at, price * 0.01 AS price
FROM raw_product_versions
QUALIFY version_id = max(version_id) OVER (PARTITION BY sku, updated_at)
