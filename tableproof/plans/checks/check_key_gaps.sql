WITH gaps AS (
    SELECT parent_table, key_value + 1 AS gap_start,
           lead(key_value) OVER (PARTITION BY parent_table ORDER BY key_value) - 1 AS gap_end
    FROM {{parent_keys}}
    WHERE parent_table <> 'retail_products'
    QUALIFY gap_start <= gap_end
), children AS (
    SELECT 'retail_customers' AS parent_table, customer_id AS key_value FROM retail_orders
    UNION ALL SELECT 'retail_orders', order_id FROM retail_order_items
), referring AS (
    SELECT gaps.parent_table, gap_start, key_value
    FROM children ASOF JOIN gaps
        ON gaps.parent_table = children.parent_table AND key_value >= gap_start
    WHERE key_value <= gap_end
)
SELECT parent_table AS table_name, gap_start, gap_end, gap_end - gap_start + 1 AS missing_count,
       count(key_value) AS referring_rows, count(DISTINCT key_value) AS referenced_keys
FROM gaps LEFT JOIN referring USING (parent_table, gap_start)
GROUP BY ALL
