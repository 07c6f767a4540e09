WITH damaged AS (
    SELECT order_id,
           CASE slot WHEN 2 THEN NULL WHEN 82 THEN 999999999 ELSE customer_id END AS customer_id,
           if(slot = 102, TIMESTAMP '2099-01-01', order_date) AS order_date,
           if(slot = 42, order_date - INTERVAL 1 DAY, shipped_date) AS shipped_date,
           if(slot = 62, 'INVALID_STATUS', status) AS status,
           load_ts,
           CASE slot WHEN 2 THEN 'null_customer_id'
                     WHEN 22 THEN 'duplicate_order_id'
                     WHEN 42 THEN 'shipped_before_order'
                     WHEN 62 THEN 'invalid_status'
                     WHEN 82 THEN 'orphan_customer_id'
                     WHEN 102 THEN 'future_order_date'
           END AS defect_type
    FROM (SELECT *, (order_id % 200 + 200) % 200 AS slot FROM retail_orders)
)
SELECT * FROM damaged
UNION ALL SELECT * FROM damaged WHERE defect_type = 'duplicate_order_id'
