SELECT 'retail_customers' AS table_name, count(*) AS row_count FROM retail_customers
UNION ALL SELECT 'retail_orders', count(*) FROM retail_orders
UNION ALL SELECT 'retail_order_items', count(*) FROM retail_order_items
UNION ALL SELECT 'retail_payments', count(*) FROM retail_payments
