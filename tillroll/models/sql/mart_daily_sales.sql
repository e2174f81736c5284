SELECT * FROM ${daily_product_rank} ORDER BY order_date NULLS LAST, daily_rank
