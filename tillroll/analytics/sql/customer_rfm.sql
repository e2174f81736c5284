SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(*) AS frequency, sum(amount)::DECIMAL(26, 2) AS spend
    FROM ${_customer_orders} GROUP BY customer_id
)
