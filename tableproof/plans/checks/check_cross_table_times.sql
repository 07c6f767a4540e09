SELECT *, (epoch_us(parent_time) - epoch_us(child_time)) // 1000000 AS seconds_early
FROM (
    SELECT 'order_before_signup' AS check_name, order_id AS child_key, customer_id AS parent_key,
           order_date AS child_time,
           (SELECT min(created_at) FROM retail_customers AS c WHERE c.customer_id = o.customer_id)
               AS parent_time
    FROM retail_orders AS o
    UNION ALL
    SELECT 'payment_before_order', payment_id, order_id, paid_at,
           (SELECT min(order_date) FROM retail_orders AS o WHERE o.order_id = p.order_id)
    FROM retail_payments AS p
)
WHERE child_time < parent_time
