WITH unlisted AS (
    SELECT sku, count(*) AS units
    FROM raw_items ANTI JOIN raw_products USING (sku)
    WHERE sku IS NOT NULL
    GROUP BY sku
)
SELECT u.sku AS product_id, units,
       if(count(DISTINCT p.sku) = 1, min(p.sku), NULL) AS likely_product_id,
       if(count(DISTINCT p.sku) = 1, units * min(price) * 0.01, NULL)::DECIMAL(26, 2)
           AS missed_revenue
FROM unlisted u
LEFT JOIN raw_products p
    ON trim(regexp_replace(lower(p.sku), '[ \t\r\n]+', ' ', 'g'), ' ')
        = trim(regexp_replace(lower(u.sku), '[ \t\r\n]+', ' ', 'g'), ' ')
GROUP BY u.sku, units
