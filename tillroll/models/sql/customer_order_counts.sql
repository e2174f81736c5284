SELECT customer AS customer_id, count(DISTINCT id) AS count_lifetime_orders,
       count_lifetime_orders > 1 AS is_repeat_buyer
FROM raw_orders
GROUP BY customer
