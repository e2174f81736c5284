WITH used AS (
    FROM raw_orders WHERE id IS NOT NULL AND customer IS NOT NULL AND ordered_at IS NOT NULL
), homes AS (
    SELECT customer, first(store_id ORDER BY ordered_at, store_id NULLS LAST) AS location_id
    FROM used
    GROUP BY ALL
), histories AS (
    SELECT customer, list(order_date ORDER BY order_date) AS dates
    FROM (SELECT customer, id, min(ordered_at)::DATE AS order_date FROM used GROUP BY ALL)
    GROUP BY ALL
), waits AS (
    SELECT location_id,
           (ifnull(dates[2], (SELECT max(ordered_at)::DATE FROM used)) - dates[1])::INT
               AS wait_days,
           count(dates[2]) AS returned, count(*) - count(dates[2]) AS still_new
    FROM homes JOIN histories USING (customer)
    GROUP BY 1, 2
), risks AS (
    SELECT *, sum(returned + still_new) OVER (PARTITION BY location_id ORDER BY wait_days DESC)
               AS at_risk
    FROM waits
)
SELECT location_id, wait_days, at_risk::BIGINT AS at_risk, returned, still_new,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY location_id ORDER BY wait_days)
           AS return_probability
FROM risks
