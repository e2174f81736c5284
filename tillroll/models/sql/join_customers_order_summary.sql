SELECT * EXCLUDE (is_repeat_buyer)
FROM ${stg_customers}
LEFT JOIN ${customer_order_counts} USING (customer_id)
LEFT JOIN ${customer_first_last_order} USING (customer_id)
LEFT JOIN ${customer_lifetime_spend} USING (customer_id)
