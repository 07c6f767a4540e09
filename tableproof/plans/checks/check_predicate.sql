SELECT 'quantity_not_positive' AS check_name, * FROM retail_order_items WHERE quantity <= 0
UNION ALL SELECT 'quantity_negative', * FROM retail_order_items WHERE quantity < 0
UNION ALL SELECT 'price_not_positive', * FROM retail_order_items WHERE unit_price <= 0
