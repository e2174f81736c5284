SELECT * REPLACE (nullif(customer_id, '') AS customer_id,
                  nullif(customer_name, '') AS customer_name)
FROM ${mart_customers}
