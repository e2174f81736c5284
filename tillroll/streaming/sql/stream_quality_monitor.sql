SELECT ordered_at::DATE AS order_date, count(*) AS row_count,
       count(*) FILTER (contains(reasons, 'null_id')) AS null_ids,
       count(*) FILTER (contains(reasons, 'unknown_customer')) AS unknown_customers,
       count(*) FILTER (contains(reasons, 'bad_total')) AS bad_totals,
       count(*) FILTER (reasons <> 'repeated_id') AS faulty_rows
FROM ${quarantine_orders}
GROUP BY ALL
