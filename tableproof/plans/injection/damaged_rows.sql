-- The marked rows after the standard defects.
WITH marked AS {{marked_rows}}
SELECT * REPLACE (
    CASE defect_type WHEN 'null_customer_id' THEN NULL WHEN 'orphan_customer_id' THEN 999999999
         ELSE customer_id END AS customer_id,
    if(defect_type = 'malformed_email', 'invalid-email', email) AS email,
    if(defect_type = 'future_order_date', TIMESTAMP '2099-01-01', order_date) AS order_date,
    if(defect_type = 'shipped_before_order', order_date - INTERVAL 1 DAY, shipped_date)
        AS shipped_date,
    if(defect_type = 'invalid_status', 'INVALID_STATUS', status) AS status,
    if(defect_type = 'negative_quantity', -1, quantity) AS quantity
)
FROM marked
UNION ALL SELECT * FROM marked WHERE defect_type = 'duplicate_order_id'
