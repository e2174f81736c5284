SELECT * EXCLUDE (location_id, customer_id, order_date) FROM ${stg_orders}
