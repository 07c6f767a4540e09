-- The shop's foreign keys.
SELECT * FROM (VALUES
    ('retail_orders', 'customer_id', 'retail_customers'),
    ('retail_order_items', 'order_id', 'retail_orders'),
    ('retail_payments', 'order_id', 'retail_orders'),
    ('retail_order_items', 'product_id', 'retail_products')
) AS relations(child_table, column_name, parent_table)
