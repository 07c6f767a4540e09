SELECT payment_id, order_id, paid_at,
       CASE WHEN order_id IS NULL THEN 'null_order'
            WHEN paid_at IS NULL THEN 'null_time'
            ELSE 'no_order_in_time'
       END AS reason
FROM retail_payments AS p
WHERE NOT EXISTS (
    SELECT 1 FROM retail_orders AS o
    WHERE o.order_id = p.order_id
      AND load_ts BETWEEN paid_at - INTERVAL 72 HOUR AND paid_at + INTERVAL 72 HOUR
)
