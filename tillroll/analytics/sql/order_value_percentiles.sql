SELECT if(grouping(location_id) = 1, 'chain', 'store') AS scope, location_id,
       count(*) AS order_count,
       list_sort(list(order_total))[(count(*) * 50 + 99) // 100] AS p50,
       list_sort(list(order_total))[(count(*) * 90 + 99) // 100] AS p90,
       list_sort(list(order_total))[(count(*) * 99 + 99) // 100] AS p99
FROM ${stg_orders}
WHERE order_total IS NOT NULL
GROUP BY ROLLUP (location_id)
