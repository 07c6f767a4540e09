SELECT order_id, if(defect_type = 'null_customer_id', NULL, customer_id) AS customer_id,
       order_date, shipped_date, status, load_ts
FROM {{marked_rows}}
WHERE table_name = 'orders'
