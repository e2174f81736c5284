SELECT *, 'testing' AS test_column,
       if(count_lifetime_orders > 1, 'returning', 'new') AS customer_type
FROM ${join_customers_order_summary}
