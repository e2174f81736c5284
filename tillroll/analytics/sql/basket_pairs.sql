WITH lines AS (SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM ${_basket_lines})
SELECT *, pair_count / count_a AS confidence,
       pair_count::DOUBLE * (SELECT count(DISTINCT order_id) FROM lines)
           / (count_a::DOUBLE * count_b) AS lift
FROM (
    SELECT a.sku AS product_a, b.sku AS product_b, count(*) AS pair_count,
           a.baskets AS count_a, b.baskets AS count_b
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.sku < b.sku
    GROUP BY ALL
)
WHERE pair_count >= 2
