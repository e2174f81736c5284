SELECT model, if(starts_with(model, 'stg_'), 'view', 'table') AS kind, row_count,
       total::DECIMAL(26, 2) AS control_total
FROM (SELECT 'stg_customers', count(*), NULL FROM raw_customers
      UNION ALL SELECT 'stg_locations', count(*), NULL FROM raw_stores
      UNION ALL SELECT 'stg_order_items', count(*), NULL FROM raw_items
      UNION ALL SELECT 'stg_orders', count(*), sum(order_total * 0.01) FROM raw_orders
      UNION ALL SELECT 'stg_products', count(*), sum(price * 0.01) FROM raw_products
      UNION ALL SELECT 'stg_supplies', count(*), sum(cost * 0.01) FROM raw_supplies
      UNION ALL SELECT 'locations', count(*), NULL FROM ${mart_locations}
      UNION ALL SELECT 'products', count(*), sum(product_price) FROM ${mart_products}
      UNION ALL SELECT 'supplies', count(*), sum(supply_cost) FROM ${mart_supplies}
      UNION ALL SELECT 'order_items', count(*), sum(product_price) FROM ${mart_order_items}
      UNION ALL SELECT 'orders', count(*), sum(order_total) FROM ${mart_orders}
      UNION ALL SELECT 'customers', count(*), sum(lifetime_spend) FROM ${mart_customers}
      UNION ALL SELECT 'daily_sales', count(*), sum(daily_revenue) FROM ${mart_daily_sales}
) AS figures (model, row_count, total)
