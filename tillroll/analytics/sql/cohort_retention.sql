WITH placed AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ${_customer_orders}
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS month_offset,
           count(DISTINCT customer_id) AS active_customers, sum(amount)::DECIMAL(26, 2) AS spend
    FROM placed GROUP BY ALL
)
SELECT cohort_month, month_offset, cohort_size, active_customers,
       active_customers / cohort_size AS retention, spend,
       (sum(spend) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DOUBLE / cohort_size
           AS value_per_customer
FROM cells
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
    USING (cohort_month)
