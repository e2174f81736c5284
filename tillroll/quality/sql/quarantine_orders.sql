SELECT *, nullif(concat_ws(',',
           if(id IS NULL, 'null_id', NULL),
           if(count(id) OVER (PARTITION BY id) > 1, 'repeated_id', NULL),
           if(customer IS NOT NULL AND NOT EXISTS (FROM raw_customers c WHERE c.id = o.customer),
              'unknown_customer', NULL),
           if(order_total <> subtotal::HUGEINT + tax_paid, 'bad_total', NULL)
       ), '') AS reasons
FROM raw_orders o
