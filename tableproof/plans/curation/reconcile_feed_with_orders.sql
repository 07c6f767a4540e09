WITH judged AS (
    SELECT source_name, order_id,
           CASE WHEN reject_reason IS NOT NULL THEN 'unreadable'
                WHEN order_id NOT IN (SELECT order_id FROM retail_orders) THEN 'not_loaded'
                WHEN EXISTS (SELECT 1 FROM retail_orders AS loaded
                             WHERE loaded.order_id = sent.order_id
                               AND loaded.customer_id IS NOT DISTINCT FROM sent.customer_id
                               AND loaded.order_date IS NOT DISTINCT FROM sent.order_date
                               AND loaded.shipped_date IS NOT DISTINCT FROM sent.shipped_date
                               AND loaded.status IS NOT DISTINCT FROM sent.status) THEN 'loaded'
                ELSE 'loaded_differently'
           END AS outcome
    FROM {{ingest_order_feed}} AS sent JOIN order_feed USING (line_id)
)
SELECT source_name, outcome, count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM judged
GROUP BY ALL
