-- The distinct keys of every parent table.
SELECT 'retail_customers' AS parent_table, customer_id AS key_value FROM retail_customers
UNION SELECT 'retail_orders', order_id FROM retail_orders
UNION SELECT 'retail_products', product_id FROM retail_products
