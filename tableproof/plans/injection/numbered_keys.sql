-- Each table's distinct keys, numbered from 0.
SELECT table_name, key_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY table_name ORDER BY key_value) - 1 AS key_position
FROM (
    SELECT 'customers' AS table_name, customer_id AS key_value FROM retail_customers
    UNION ALL SELECT 'orders', order_id FROM retail_orders
    UNION ALL SELECT 'order_items', order_id FROM retail_order_items
    UNION ALL SELECT 'payments', payment_id FROM retail_payments
)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
