WITH candidates AS (
    SELECT order_id, customer_id, order_date, shipped_date, status, load_ts
    FROM {{order_faults}}
    WHERE NOT (null_customer OR order_date IS NULL OR bad_status OR early_shipping)
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY load_ts DESC, status DESC, customer_id DESC, order_date DESC,
                 shipped_date DESC NULLS LAST) = 1
), applied AS (
    SELECT differing.*, if(stored.order_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM (SELECT * FROM candidates EXCEPT SELECT * FROM baseline_orders) AS differing
    LEFT JOIN baseline_orders AS stored USING (order_id)
    WHERE stored.order_id IS NULL OR differing.load_ts >= stored.load_ts
)
SELECT * FROM applied
UNION ALL SELECT *, 'unchanged' FROM baseline_orders ANTI JOIN applied USING (order_id)
