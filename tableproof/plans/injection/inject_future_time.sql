SELECT order_id, customer_id,
       if(defect_type = 'future_order_date', TIMESTAMP '2099-01-01', order_date) AS order_date,
       shipped_date, status, load_ts
FROM {{marked_rows}}
WHERE table_name = 'orders'
