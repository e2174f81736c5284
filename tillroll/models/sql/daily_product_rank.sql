SELECT *, row_number() OVER (
           PARTITION BY order_date
           ORDER BY daily_revenue DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST
       ) AS daily_rank
FROM ${daily_product_sales}
