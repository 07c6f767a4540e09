(SELECT 'customers' AS table_name, * FROM retail_customers ORDER BY ALL NULLS FIRST LIMIT 5)
UNION ALL BY NAME
(SELECT 'orders' AS table_name, * FROM retail_orders ORDER BY ALL NULLS FIRST LIMIT 5)
UNION ALL BY NAME
(SELECT 'order_items' AS table_name, * FROM retail_order_items ORDER BY ALL NULLS FIRST LIMIT 5)
UNION ALL BY NAME
(SELECT 'payments' AS table_name, * FROM retail_payments ORDER BY ALL NULLS FIRST LIMIT 5)
