SELECT *, row_count = expected_rows AS passed
FROM (
    SELECT 'customers' AS table_name, count(*) AS row_count,
           count(DISTINCT customer_id) AS expected_rows
    FROM retail_customers
    UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id) FROM retail_orders
    UNION ALL SELECT 'order_items', count(*), NULL FROM retail_order_items
    UNION ALL SELECT 'payments', count(*), count(DISTINCT payment_id) FROM retail_payments
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM retail_products
)
