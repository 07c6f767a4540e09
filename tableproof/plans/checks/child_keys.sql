-- The foreign key of every child row.
SELECT 'retail_orders' AS child_table, 'customer_id' AS column_name, customer_id AS key_value
FROM retail_orders
UNION ALL SELECT 'retail_order_items', 'order_id', order_id FROM retail_order_items
UNION ALL SELECT 'retail_payments', 'order_id', order_id FROM retail_payments
UNION ALL SELECT 'retail_order_items', 'product_id', product_id FROM retail_order_items
