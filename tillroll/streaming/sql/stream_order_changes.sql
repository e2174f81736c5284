SELECT * FROM ${merge_order_changes}
