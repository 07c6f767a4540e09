-- Every quantity, price and amount as a double.
SELECT 'retail_order_items' AS table_name, 'quantity' AS column_name, quantity::DOUBLE AS x
FROM retail_order_items
UNION ALL SELECT 'retail_order_items', 'unit_price', unit_price + 0e0 FROM retail_order_items
UNION ALL SELECT 'retail_payments', 'amount', amount + 0e0 FROM retail_payments
