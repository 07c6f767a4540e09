WITH judged_customers AS (
    SELECT customer_id, if(email LIKE '%@%', 'accepted', 'own_defect') AS outcome
    FROM retail_customers
), judged_orders AS (
    SELECT order_id,
           CASE WHEN bad_status OR early_shipping THEN 'own_defect'
                WHEN no_customer THEN 'parent_missing'
                WHEN customer_id IN (SELECT customer_id FROM judged_customers
                                     WHERE outcome = 'accepted') THEN 'accepted'
                ELSE 'parent_rejected'
           END AS outcome
    FROM {{order_faults}}
), order_children AS (
    SELECT 'retail_order_items' AS table_name, order_id AS key_value, order_id,
           quantity IS NULL OR quantity <= 0 AS own_defect
    FROM retail_order_items
    UNION ALL SELECT 'retail_payments', payment_id, order_id, amount IS NULL FROM retail_payments
)
SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT key_value) AS key_count
FROM (
    SELECT table_name, key_value,
           CASE WHEN own_defect THEN 'own_defect'
                WHEN order_id IN (SELECT order_id FROM judged_orders WHERE outcome = 'accepted')
                    THEN 'accepted'
                WHEN order_id IN (SELECT order_id FROM judged_orders) THEN 'parent_rejected'
                ELSE 'parent_missing'
           END AS outcome
    FROM order_children
    UNION ALL SELECT 'retail_customers', * FROM judged_customers
    UNION ALL SELECT 'retail_orders', * FROM judged_orders
)
GROUP BY ALL
