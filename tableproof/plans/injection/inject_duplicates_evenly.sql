SELECT *, false AS is_copy FROM retail_order_items
UNION ALL
SELECT *, true FROM retail_order_items
WHERE order_id IN (SELECT key_value FROM {{numbered_keys}}
                   WHERE table_name = 'order_items' AND key_position % 100 = 2)
