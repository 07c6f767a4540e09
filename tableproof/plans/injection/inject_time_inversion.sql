SELECT order_id, customer_id, order_date,
       if(defect_type = 'shipped_before_order', order_date - INTERVAL 1 DAY, shipped_date)
           AS shipped_date,
       status, load_ts
FROM {{marked_rows}}
WHERE table_name = 'orders'
