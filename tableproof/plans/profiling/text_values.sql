-- Every value of every string column.
SELECT 'retail_customers' AS table_name, 'email' AS column_name, email AS cell FROM retail_customers
UNION ALL SELECT 'retail_customers', 'country', country FROM retail_customers
UNION ALL SELECT 'retail_orders', 'status', status FROM retail_orders
UNION ALL SELECT 'retail_payments', 'method', method FROM retail_payments
UNION ALL SELECT 'retail_products', 'title', title FROM retail_products
UNION ALL SELECT 'retail_products', 'description', description FROM retail_products
UNION ALL SELECT 'order_feed', 'raw_line', raw_line FROM order_feed
