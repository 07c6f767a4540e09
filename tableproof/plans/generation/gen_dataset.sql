SELECT 'customers' AS table_name, * FROM {{gen_customers}}
UNION ALL BY NAME SELECT 'orders' AS table_name, * FROM {{gen_orders}}
UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM {{gen_order_items}}
UNION ALL BY NAME SELECT 'payments' AS table_name, * FROM {{gen_payments}}
