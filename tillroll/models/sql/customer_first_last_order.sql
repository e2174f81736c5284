SELECT customer AS customer_id, min(ordered_at)::DATE AS first_order_date,
       max(ordered_at)::DATE AS last_order_date
FROM raw_orders
GROUP BY ALL
