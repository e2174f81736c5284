WITH typed AS (SELECT order_id, type FROM raw_items LEFT JOIN raw_products USING (sku)),
flagged AS (
    SELECT store_id, EXISTS (FROM typed WHERE order_id = o.id) AS items,
           EXISTS (FROM typed WHERE order_id = o.id AND type = 'sandwich') AS food,
           EXISTS (FROM typed WHERE order_id = o.id AND type = 'beverage') AS drink
    FROM raw_orders o
)
SELECT store_id AS location_id, count(*) FILTER (food AND NOT drink) AS food_only,
       count(*) FILTER (drink AND NOT food) AS drink_only,
       count(*) FILTER (food AND drink) AS food_and_drink,
       count(*) FILTER (items AND NOT food AND NOT drink) AS other_items,
       count(*) FILTER (NOT items) AS no_items,
       food_and_drink / nullif(food_only + food_and_drink, 0) AS drink_attach_rate
FROM flagged
GROUP BY store_id
