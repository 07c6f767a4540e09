SELECT order_id, customer_id, order_date, shipped_date,
       if(defect_type = 'invalid_status', 'INVALID_STATUS', status) AS status, load_ts
FROM {{marked_rows}}
WHERE table_name = 'orders'
