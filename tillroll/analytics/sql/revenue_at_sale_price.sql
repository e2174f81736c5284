SELECT date_trunc('month', order_date)::DATE AS order_month, product_id, count(*) AS units,
       count(*) - count(price) AS unpriced_units, ifnull(sum(price), 0)::DECIMAL(26, 2) AS revenue
FROM ${_sales} s ASOF LEFT JOIN ${_prices} p ON sku = product_id AND ordered_at >= updated_at
WHERE ordered_at IS NOT NULL
GROUP BY ALL
