SELECT 'customers' AS table_name, * FROM retail_customers
UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM retail_orders
UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM retail_order_items
UNION ALL BY NAME SELECT 'payments' AS table_name, * FROM retail_payments
