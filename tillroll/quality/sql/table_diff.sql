WITH actual AS (SELECT id, customer, order_total FROM raw_orders),
expected AS (SELECT id, customer, order_total FROM ${merge_order_changes})
SELECT *, count(*) AS n_rows
FROM (SELECT *, 'actual' AS side FROM (FROM actual EXCEPT ALL FROM expected)
      UNION ALL SELECT *, 'expected' FROM (FROM expected EXCEPT ALL FROM actual))
GROUP BY ALL
