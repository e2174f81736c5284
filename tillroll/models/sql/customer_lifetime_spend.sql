SELECT customer AS customer_id, sum(subtotal * 0.01)::DECIMAL(26, 2) AS lifetime_spend_pretax,
       sum(tax_paid * 0.01)::DECIMAL(26, 2) AS lifetime_tax_paid,
       sum(order_total * 0.01)::DECIMAL(26, 2) AS lifetime_spend
FROM raw_orders
GROUP BY ALL
