-- Every cell of the baseline and the current orders: as text, and as a number if it has an order.
WITH both_sides AS (
    SELECT false AS is_current, * FROM baseline_orders
    UNION ALL SELECT true, * FROM retail_orders
)
SELECT is_current, order_id,
       unnest(['order_id', 'customer_id', 'order_date', 'shipped_date', 'status', 'load_ts'])
           AS column_name,
       unnest([order_id::VARCHAR, customer_id::VARCHAR, order_date::VARCHAR, shipped_date::VARCHAR,
               status, load_ts::VARCHAR]) AS cell,
       unnest([order_id, customer_id, epoch_us(order_date), epoch_us(shipped_date), NULL,
               epoch_us(load_ts)]) AS number
FROM both_sides
