WITH dormant AS (
    SELECT customer
    FROM (FROM raw_orders UNION ALL BY NAME FROM raw_order_changes)
    WHERE customer IS NOT NULL
    GROUP BY ALL
    HAVING max(ordered_at) < TIMESTAMP '2024-01-01'
), named (table_name, is_sale, one, other) AS (
    SELECT 'raw_customer_links', false, customer_id, linked_id FROM raw_customer_links
    UNION ALL SELECT unnest(['raw_customers', 'customers']), false, id, id FROM raw_customers
    UNION ALL SELECT unnest(['raw_orders', 'orders']), true, customer, customer FROM raw_orders
    UNION ALL SELECT 'raw_order_changes', true, customer, customer FROM raw_order_changes
), judged AS (
    SELECT *, ifnull(one IN (FROM dormant) OR other IN (FROM dormant), false) AS erased FROM named
)
SELECT table_name, count(*) FILTER (is_sale OR NOT erased) AS row_count,
       count(*) FILTER (erased) AS erased_rows,
       ifnull(list_unique(flatten(list([one, other]) FILTER (NOT erased))), 0)::BIGINT
           AS customer_count
FROM unnest(['raw_customers', 'raw_orders', 'raw_order_changes', 'raw_customer_links', 'orders',
             'customers']) AS stored (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
