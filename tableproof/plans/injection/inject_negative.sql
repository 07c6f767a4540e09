SELECT order_id, product_id, quantity, unit_price
FROM {{damaged_rows}}
WHERE table_name = 'order_items'
