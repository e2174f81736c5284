SELECT *, (revenue - cost)::DECIMAL(26, 2) AS gross_profit
FROM (
    SELECT store_id AS location_id, date_trunc('month', ordered_at)::DATE AS order_month,
           min((SELECT min(name) FROM raw_stores s WHERE s.id = o.store_id)) AS location_name,
           count(*) AS order_count, ifnull(sum(subtotal * 0.01), 0)::DECIMAL(26, 2) AS revenue,
           ifnull(sum(tax_paid * 0.01), 0)::DECIMAL(26, 2) AS tax,
           ifnull(sum((SELECT sum(s.cost * 0.01) FROM raw_items i JOIN raw_supplies s USING (sku)
                       WHERE i.order_id = o.id)), 0)::DECIMAL(26, 2) AS cost
    FROM raw_orders o
    GROUP BY location_id, order_month
)
