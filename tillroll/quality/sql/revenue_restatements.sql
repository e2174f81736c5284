SELECT store_id AS location_id, date_trunc('month', ordered_at)::DATE AS order_month,
       sum(sign)::BIGINT AS order_change,
       ifnull(sum(sign * subtotal * 0.01), 0)::DECIMAL(26, 2) AS revenue_change,
       ifnull(sum(sign * tax_paid * 0.01), 0)::DECIMAL(26, 2) AS tax_change
FROM (SELECT *, 1 AS sign FROM ${merge_order_changes} UNION ALL SELECT *, -1 FROM raw_orders)
GROUP BY ALL
HAVING order_change <> 0 OR revenue_change <> 0 OR tax_change <> 0
