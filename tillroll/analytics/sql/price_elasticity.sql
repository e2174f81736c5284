WITH shares AS (
    SELECT product_id, order_date::TIMESTAMP AS midnight,
           count(*) / sum(count(*)) OVER (PARTITION BY order_date) AS share
    FROM ${_sales} WHERE order_date IS NOT NULL GROUP BY product_id, order_date
)
SELECT product_id, count(*) AS day_count, count(DISTINCT price) AS price_count,
       regr_slope(ln(share), ln(price::DOUBLE)) AS elasticity,
       regr_intercept(ln(share), ln(price::DOUBLE)) AS intercept
FROM shares ASOF JOIN ${_prices} p ON sku = product_id AND midnight >= updated_at
WHERE price > 0
GROUP BY product_id
HAVING price_count > 1
