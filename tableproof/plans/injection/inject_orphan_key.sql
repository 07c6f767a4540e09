SELECT order_id, if(defect_type = 'orphan_customer_id', 999999999, customer_id) AS customer_id,
       order_date, shipped_date, status, load_ts
FROM {{marked_rows}}
WHERE table_name = 'orders'
