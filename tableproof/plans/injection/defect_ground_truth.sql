SELECT defect_type, 'retail_' || table_name AS table_name, key_value, count(*) AS hit_rows,
       count(*) FILTER (CASE defect_type
           WHEN 'null_customer_id' THEN customer_id IS NOT NULL
           WHEN 'negative_quantity' THEN quantity IS DISTINCT FROM -1
           WHEN 'duplicate_order_id' THEN true
           WHEN 'shipped_before_order'
               THEN shipped_date IS DISTINCT FROM order_date - INTERVAL 1 DAY
           WHEN 'invalid_status' THEN status IS DISTINCT FROM 'INVALID_STATUS'
           WHEN 'orphan_customer_id' THEN customer_id IS DISTINCT FROM 999999999
           WHEN 'malformed_email' THEN email IS DISTINCT FROM 'invalid-email'
           WHEN 'future_order_date' THEN order_date IS DISTINCT FROM TIMESTAMP '2099-01-01'
       END) AS changed_rows
FROM {{marked_rows}}
WHERE defect_type IS NOT NULL
GROUP BY ALL
