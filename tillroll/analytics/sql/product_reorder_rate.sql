SELECT product_id, count(*) AS buyers, count(dates[2]) AS repeat_buyers,
       repeat_buyers / buyers AS reorder_rate, avg(dates[2] - dates[1]) AS mean_days_to_reorder
FROM (
    SELECT product_id, customer_id, list_sort(list(DISTINCT order_date)) AS dates
    FROM ${_sales} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
GROUP BY product_id
