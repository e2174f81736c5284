WITH sold AS (
    SELECT order_month, product_id, units - unpriced_units AS units, revenue
    FROM ${revenue_at_sale_price}
), priced AS (
    FROM sold
    UNION ALL
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE,
           NULL, 0, 0
    FROM sold
), months AS (
    SELECT now.order_month, sum(now.units) AS units, sum(now.revenue) AS revenue,
           ifnull(sum(now.revenue - now.units * base.revenue / nullif(base.units, 0)), 0)
               AS price_effect
    FROM priced now
    LEFT JOIN priced base
        ON base.product_id = now.product_id
        AND base.order_month + INTERVAL 1 MONTH = now.order_month
    GROUP BY ALL
)
SELECT now.order_month, now.revenue::DECIMAL(26, 2) AS revenue,
       (now.revenue - base.revenue)::DECIMAL(26, 2) AS revenue_change,
       ifnull((now.units - base.units) * (base.revenue / nullif(base.units, 0)), revenue_change)
           AS volume_effect,
       now.price_effect, revenue_change - volume_effect - now.price_effect AS mix_effect
FROM months now JOIN months base ON base.order_month + INTERVAL 1 MONTH = now.order_month
