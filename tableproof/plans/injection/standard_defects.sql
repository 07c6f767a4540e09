-- The standard defects, each with the key position at which it starts under seed 0.
SELECT * FROM (VALUES
    ('defect_001', 'orders', 'customer_id', 'null_customer_id', 0),
    ('defect_002', 'order_items', 'quantity', 'negative_quantity', 20),
    ('defect_003', 'orders', 'order_id', 'duplicate_order_id', 200),
    ('defect_004', 'orders', 'shipped_date,order_date', 'shipped_before_order', 400),
    ('defect_005', 'orders', 'status', 'invalid_status', 600),
    ('defect_006', 'orders', 'customer_id', 'orphan_customer_id', 800),
    ('defect_007', 'customers', 'email', 'malformed_email', 100),
    ('defect_008', 'orders', 'order_date', 'future_order_date', 1000)
) AS defects(defect_id, table_name, column_name, defect_type, base)
