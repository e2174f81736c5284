SELECT * EXCLUDE (copies), (sum(copies) OVER (PARTITION BY id))::BIGINT AS n_rows,
       count(*) OVER (PARTITION BY id) AS n_versions
FROM (SELECT *, count(*) AS copies FROM raw_orders WHERE id IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ordered_at DESC NULLS LAST, order_total DESC NULLS LAST, subtotal DESC NULLS LAST,
             tax_paid DESC NULLS LAST, customer DESC NULLS LAST, store_id DESC NULLS LAST
) = 1
