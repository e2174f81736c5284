WITH dated AS (
    SELECT *, date_trunc('month', ordered_at)::DATE AS order_month
    FROM raw_orders
    WHERE ordered_at IS NOT NULL
), observed AS (
    SELECT 'order_total' AS column_name, order_month, order_total::VARCHAR AS value FROM dated
    UNION ALL SELECT 'store_id', order_month, store_id FROM dated
    UNION ALL SELECT 'sku', order_month, sku FROM dated JOIN raw_items ON order_id = dated.id
), counted AS (
    SELECT column_name, (order_month + to_months(later))::DATE AS order_month, value,
           count(*) FILTER (later = 0) AS own, count(*) FILTER (later = 1) AS earlier
    FROM observed, unnest([0, 1]) AS shifts (later)
    WHERE value IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT column_name, order_month, value,
           own / nullif(sum(own) OVER whole, 0) - earlier / nullif(sum(earlier) OVER whole, 0)
               AS gap
    FROM counted
    WINDOW whole AS (PARTITION BY column_name, order_month)
), distances AS (
    SELECT column_name, order_month,
           if(column_name = 'order_total', max(abs(running)), sum(abs(gap)) / 2) AS distance
    FROM (SELECT *, sum(gap) OVER rising AS running
          FROM gaps
          WINDOW rising AS (PARTITION BY column_name, order_month
                            ORDER BY try_cast(value AS BIGINT)))
    GROUP BY column_name, order_month
)
SELECT column_name, order_month, count(*) AS row_count, count(*) - count(value) AS null_count,
       any_value(distance) AS distance
FROM observed LEFT JOIN distances USING (column_name, order_month)
GROUP BY ALL
