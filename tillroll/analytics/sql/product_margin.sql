SELECT *, (units_sold * (product_price - unit_cost))::DECIMAL(26, 2) AS gross_profit,
       (product_price - unit_cost)::DOUBLE / nullif(product_price, 0)::DOUBLE AS margin_rate
FROM (
    SELECT product_id, product_name, product_price, supply_cost AS unit_cost,
           (SELECT count(*) FROM raw_items WHERE sku = product_id) AS units_sold
    FROM ${stg_products} LEFT JOIN ${product_supply_cost} USING (product_id)
)
