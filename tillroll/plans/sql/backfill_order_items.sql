SELECT date_trunc('month', order_date)::DATE AS order_month,
       if(order_date >= DATE '2024-10-01', 2, 1) AS written_in_run,
       count(*) AS row_count, sum(product_price)::DECIMAL(26, 2) AS revenue
FROM ${mart_order_items}
GROUP BY ALL
