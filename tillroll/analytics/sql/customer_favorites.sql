WITH stores AS (
    SELECT customer AS customer_id, first(store_id ORDER BY n DESC, store_id) AS id, max(n) AS top
    FROM (SELECT customer, store_id, count(store_id) AS n FROM raw_orders GROUP BY ALL)
    WHERE customer IS NOT NULL GROUP BY ALL
), products AS (
    SELECT customer_id, first(product_id ORDER BY n DESC, product_id) AS id, max(n) AS top,
           count(*) AS kinds
    FROM (SELECT customer_id, product_id, count(*) AS n FROM ${_sales} GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_id, s.id AS usual_location_id, s.top AS location_orders,
       p.id AS favorite_product_id, ifnull(p.top, 0) AS product_units,
       ifnull(kinds, 0) AS distinct_products
FROM stores s LEFT JOIN products p USING (customer_id)
