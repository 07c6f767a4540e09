SELECT check_name, table_name, count(tested.table_name) AS total_rows,
       count(*) FILTER (violates) AS violation_count,
       total_rows - count(violates) AS unknown_count, violation_count = 0 AS passed
FROM (
    SELECT 'quantity_not_positive' AS check_name, 'retail_order_items' AS table_name,
           quantity <= 0 AS violates
    FROM retail_order_items
    UNION ALL SELECT 'quantity_negative', 'retail_order_items', quantity < 0 FROM retail_order_items
    UNION ALL SELECT 'price_not_positive', 'retail_order_items', unit_price <= 0
              FROM retail_order_items
    UNION ALL SELECT 'amount_not_positive', 'retail_payments', amount <= 0 FROM retail_payments
    UNION ALL SELECT 'customer_missing', 'retail_orders', customer_id IS NULL FROM retail_orders
    UNION ALL SELECT 'shipped_before_order', 'retail_orders', shipped_date < order_date
              FROM retail_orders
) AS tested
RIGHT JOIN (VALUES
    ('quantity_not_positive', 'retail_order_items'), ('quantity_negative', 'retail_order_items'),
    ('price_not_positive', 'retail_order_items'), ('amount_not_positive', 'retail_payments'),
    ('customer_missing', 'retail_orders'), ('shipped_before_order', 'retail_orders')
) AS checks(check_name, table_name) USING (check_name, table_name)
GROUP BY check_name, table_name
