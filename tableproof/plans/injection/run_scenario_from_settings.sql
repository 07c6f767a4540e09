WITH customers AS {{gen_customers}}, orders AS {{gen_orders}},
     items AS {{gen_order_items}}, payments AS {{gen_payments}}
SELECT unnest(['customers', 'customers_defective']) AS table_name, count(*) AS row_count,
       NULL::BIGINT AS violation_count
FROM customers
UNION ALL SELECT unnest(['payments', 'payments_defective']), count(*), NULL FROM payments
UNION ALL SELECT 'orders', count(*), 0 FROM orders
UNION ALL SELECT 'orders_defective', count(*) + count(*) FILTER (order_id BETWEEN 203 AND 302),
                 count(*) FILTER (order_id BETWEEN 3 AND 102 OR order_id BETWEEN 803 AND 902)
          FROM orders
UNION ALL SELECT 'order_items', count(*), 0 FROM items
UNION ALL SELECT 'order_items_defective', count(*), count(*) FILTER (order_id BETWEEN 23 AND 122)
          FROM items
UNION ALL SELECT 'injected_defects', 8, NULL
UNION ALL SELECT 'dq_profiles', 19, NULL
