WITH counted AS (
    SELECT location_id, order_date, count(*) AS order_count,
           median(count(*)) OVER (PARTITION BY location_id, isodow(order_date)) AS usual_count
    FROM ${_store_orders} GROUP BY location_id, order_date
), spread_out AS (
    SELECT *, median(abs(order_count - usual_count))
               OVER (PARTITION BY location_id, isodow(order_date)) AS spread
    FROM counted
)
SELECT *, (order_count - usual_count) / greatest(spread, 1) AS score
FROM spread_out
WHERE abs(score) >= 5
