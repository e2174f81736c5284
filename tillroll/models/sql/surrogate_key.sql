SELECT *, md5(
           ifnull(order_id, '_surrogate_key_null_') || '-'
           || ifnull(product_id, '_surrogate_key_null_')
       ) AS line_key
FROM ${stg_order_items}
