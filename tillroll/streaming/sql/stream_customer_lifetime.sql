SELECT customer_id, count_lifetime_orders, first_order_date, last_order_date, lifetime_spend,
       if(is_repeat_buyer, 'returning', 'new') AS customer_type
FROM ${customer_order_counts}
JOIN ${customer_first_last_order} USING (customer_id)
JOIN ${customer_lifetime_spend} USING (customer_id)
