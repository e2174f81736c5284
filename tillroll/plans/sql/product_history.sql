WITH saves AS (
    FROM raw_product_versions
    QUALIFY version_id = max(version_id) OVER (PARTITION BY sku, updated_at)
), starts AS (
    FROM saves
    QUALIFY [name, type, price::VARCHAR] IS DISTINCT FROM
        lag([name, type, price::VARCHAR]) OVER (PARTITION BY sku ORDER BY updated_at)
)
SELECT sku AS product_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY sku ORDER BY updated_at) AS valid_to,
       name AS product_name, type AS product_type, (price * 0.01)::DECIMAL(16, 2) AS product_price
FROM starts
