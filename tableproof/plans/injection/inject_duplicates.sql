SELECT * FROM retail_orders
UNION ALL
SELECT * FROM retail_orders
WHERE order_id IN (SELECT key_value FROM {{hit_keys}} WHERE defect_type = 'duplicate_order_id')
